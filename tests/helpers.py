"""Builders of small raw tables for tests."""

from __future__ import annotations

from flightrisk.schemas import RAW_COLUMNS


def raw_frame(spark, table: str, header: list[str], rows: list[list]):
    """A raw table with the given columns filled and every other column NULL."""
    cols = RAW_COLUMNS[table]
    full = [tuple(r[header.index(c)] if c in header else None for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def write_source(spark, folder: str, tables: dict) -> str:
    """Write raw tables (name -> DataFrame) as <folder>/<name>.parquet."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
