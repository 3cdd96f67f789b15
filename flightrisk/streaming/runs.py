"""Live per-run step status from streamed step and row-count log rows.

Step rows and count-snapshot rows arrive as two file streams (in id order);
they are unioned into one query so a single checkpoint records progress.  Each
micro-batch stores its rows idempotently; the monitor view is the run step
roll-up over the stored rows joined to the run log, so a snapshot that arrives
before its step is simply counted once the step is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightrisk.plans.history import run_step_rollup
from flightrisk.streaming.sinks import write_batch_partition

STEP_FIELDS = ["StepLogId", "RunId", "StepName", "StepStatus", "DurationSeconds"]


class RunMonitor:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{self.root}/events", batch_id)

    def run(self, steps_source: str, steps_schema: StructType, counts_source: str,
            counts_schema: StructType, max_files_per_trigger: int | None = 1) -> None:
        """Process all step and count files now available, then stop.

        A batch takes ``max_files_per_trigger`` files of each kind, or all of them if that is None.
        """
        limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
        steps = (self.spark.readStream.schema(steps_schema)
                 .options(**limit).parquet(steps_source)
                 .select(F.lit("step").alias("Kind"), *STEP_FIELDS,
                         F.lit(None).cast("long").alias("CountLogId")))
        counts = (self.spark.readStream.schema(counts_schema)
                  .options(**limit).parquet(counts_source)
                  .select(F.lit("count").alias("Kind"), "StepLogId",
                          F.lit(None).cast("long").alias("RunId"),
                          F.lit(None).cast("string").alias("StepName"),
                          F.lit(None).cast("string").alias("StepStatus"),
                          F.lit(None).cast("decimal(18,2)").alias("DurationSeconds"),
                          "CountLogId"))
        query = (steps.unionByName(counts).writeStream.foreachBatch(self.sink)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def monitor(self, runs: DataFrame) -> DataFrame:
        events = self.spark.read.parquet(f"{self.root}/events")
        steps = events.where(F.col("Kind") == "step").select(*STEP_FIELDS)
        counts = events.where(F.col("Kind") == "count").select("CountLogId", "StepLogId")
        return run_step_rollup(runs, steps, counts)
