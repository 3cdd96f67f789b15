"""Key-based merge for Parquet tables, which have no MERGE statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; new keys are added.

    Target rows whose key is absent from the source are kept unchanged.  Repeated
    source keys are an error; the result is therefore idempotent: merging the same
    source twice gives the same table.  The merge is one anti-join and a union, both
    partitioned by the key.
    """
    assert_unique(source, keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when ``keys`` repeat in ``df`` (one aggregate, partial per partition)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate source key {dup[0].asDict()}")
