"""Surrogate keys: gapless ordered numbering and Unknown members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.session import ensure_checkpoint_dir


def number_in_order(df: DataFrame, order_col: str | list[str], key_name: str) -> DataFrame:
    """Add ``key_name`` = 1..N, gapless, in ascending binary order of ``order_col``.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    folder so the sampled range bounds cannot move if a task is recomputed.
    Each row's key is the count of rows in earlier partitions plus its position
    in its own partition; only one count per partition reaches the driver.
    ``order_col`` (one column or a list) must be unique and non-NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ordered = df.orderBy(*[F.col(c).asc() for c in order]).checkpoint(eager=True)
    tagged = ordered.select(F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"), *df.columns)
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(off), "_pid")
            .select((F.col("_off") + local + 1).cast("int").alias(key_name), *df.columns))


def number_within_groups(df: DataFrame, group_col: str, order_col: str, key_name: str) -> DataFrame:
    """Add ``key_name`` = 1..N within each group, gapless, in binary order of ``order_col``.

    One global numbering over (group, value) serves every group: a group's keys
    are contiguous, so subtracting the group's first global number (one small
    aggregate, one row per group) restarts them at 1.
    """
    numbered = number_in_order(df, [group_col, order_col], "_global")
    firsts = numbered.groupBy(F.col(group_col).alias("_g")).agg(F.min("_global").alias("_first"))
    joined = numbered.join(F.broadcast(firsts), numbered[group_col] == F.col("_g"))
    return joined.select((F.col("_global") - F.col("_first") + 1).cast("int").alias(key_name),
                         *df.columns)


def with_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append the Unknown row; columns not in ``values`` are NULL."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def not_unknown_label(c: Column) -> Column:
    """False for values that would collide with the Unknown member."""
    return F.upper(F.rtrim(c)) != F.lit("UNKNOWN")
