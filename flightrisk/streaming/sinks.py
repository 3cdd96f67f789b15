"""Exactly-once micro-batch output for file tables.

Every micro-batch writes its rows into its own ``batch_id=<n>`` partition with
dynamic partition overwrite.  If a batch is replayed after a failure (the
stream's checkpoint had not yet recorded it), the replay overwrites the same
partition instead of adding a second copy, so output is never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))
