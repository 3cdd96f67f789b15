"""Intermediate tables of one run, written below the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A batch of texts or sets on its way to Python is held by the JVM and by the Python
# worker, several times over, for each running task.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session that runs in one process gets a temporary folder of
    its own; on a cluster, whose machines share no such folder, that is an error.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        named = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", named)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


class Scratch:
    """Writes tables as Parquet and reads them again, which cuts their lineage.

    A table outlives the executors that wrote it.  ``drop`` removes a table that
    this object wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        self._made.add(table)
        usual = self.spark.conf.get(_BATCH_SETTING)
        self.spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        try:
            df.write.option("compression", "zstd").parquet(self.path(table))
        finally:
            self.spark.conf.set(_BATCH_SETTING, usual)
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def drop(self, *tables: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            if table in self._made:
                path = jvm.org.apache.hadoop.fs.Path(self.path(table))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(table)

    def drop_others(self, *tables: str) -> None:
        """Remove all tables that this object wrote, except for ``tables``."""
        self.drop(*sorted(self._made - set(tables)))
