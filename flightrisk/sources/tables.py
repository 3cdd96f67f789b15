"""Read the raw input tables and run-history logs from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightrisk.schemas import RAW_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; raw tables keep their file column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in RAW_COLUMNS:
        df = df.select(*RAW_COLUMNS[name])
    return df


class SourceTables:
    """Lazy accessor for the tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
