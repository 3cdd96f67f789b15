"""Session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions (hot operators, NULL keys) at run
# time; partitions are sized by bytes (scan splits and post-shuffle targets of
# 256 MiB) so the same code fits executor memory from a laptop to a large
# cluster; timestamps are zone-less, so the session runs in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.files.maxPartitionBytes": "256m",
    # per-incident stream state lives as long as incidents can be restated, so
    # it is kept in RocksDB on executor disk rather than on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # very long documents fill a batch of many rows; this bounds it by bytes
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "flightrisk",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with RECOMMENDED_CONF applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored layers, stream checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor.  The setting must be present.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
