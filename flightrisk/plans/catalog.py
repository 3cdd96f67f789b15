"""Data catalog: one row for each column of the warehouse, with a profile of its values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightrisk.operators.checks import union_all

LONG_TEXT = 40


def _described(table: str, df: DataFrame) -> DataFrame:
    """All figures but the distinct count, in one pass without a shuffle of rows."""
    columns = []
    for position, field in enumerate(df.schema.fields, 1):
        value = F.col(field.name)
        length = F.max(F.length(value)) if isinstance(field.dataType, StringType) else F.lit(None).cast("int")
        columns.append(F.struct(
            F.lit(table).alias("TableName"), F.lit(field.name).alias("ColumnName"), F.lit(position).alias("Position"),
            F.lit(field.dataType.simpleString()).alias("DataType"), F.count(F.lit(1)).alias("RowCount"),
            (F.count(F.lit(1)) - F.count(value)).alias("NullCount"), F.min(value).cast("string").alias("MinValue"),
            F.max(value).cast("string").alias("MaxValue"), length.alias("MaxLength")))
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def _values(table: str, df: DataFrame) -> DataFrame:
    """Every non-NULL value as text with its column; long texts stand as their SHA-256 digests."""
    text = lambda name: F.col(name).cast("string")
    pairs = F.array(*(F.struct(F.lit(name).alias("ColumnName"), F.when(F.length(text(name)) > LONG_TEXT, F.sha2(text(name), 256))
                               .otherwise(text(name)).alias("value")) for name in df.columns))
    return df.select(F.lit(table).alias("TableName"), F.inline(pairs)).where("value is not null")


def warehouse_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of all columns of ``tables``, load times left out.

    Distinct values are counted exactly by one aggregate over (table, column, value) for all
    columns together, which is combined before it is shuffled.
    """
    tables = {name: df.drop("DwhLoadDate") for name, df in tables.items()}
    distinct = union_all([_values(name, df) for name, df in tables.items()]).distinct().groupBy("TableName", "ColumnName").agg(
        F.count("*").alias("DistinctCount"))
    described = union_all([_described(name, df) for name, df in tables.items()])
    return described.join(distinct, ["TableName", "ColumnName"], "left").select(
        "TableName", "ColumnName", "Position", "DataType", "RowCount", "NullCount",
        F.coalesce("DistinctCount", F.lit(0)).alias("DistinctCount"), "MinValue", "MaxValue", "MaxLength")
