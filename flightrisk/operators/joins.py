"""Lookups against tables with unique keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           salt_col: str | None = None) -> DataFrame:
    """Left outer equi-join of ``left`` to a lookup table with unique keys.

    Every left row is kept once.  Spark chooses the join by the size in bytes: a small
    lookup is sent to all tasks, a large one shuffled with the left side.  For the latter,
    NULL left keys, which can never match, are replaced by a value unique to the row
    (``salt_col``), so that they spread over all partitions.  Hot keys are split by the
    adaptive skew-join rule.
    """
    if salt_col is None:
        return left.join(right, left[left_key] == right[right_key], "left")
    jk = "_lookup_key"
    salted = left.withColumn(
        jk, F.coalesce(F.col(left_key), F.concat(F.lit("\u0000"), F.col(salt_col).cast("string"))))
    return salted.join(right, salted[jk] == right[right_key], "left").drop(jk)
