"""Run-history reports over the run, step and table-count logs.

The logs hold one row per run, per layer step and per row-count snapshot, so
they stay small next to the incident data; every report is a single aggregate
or top-k over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.functions.risk import rounded_ratio

RUN_COLUMNS = ["RunId", "PipelineName", "RunStatus", "StartTime", "EndTime", "DurationSeconds",
               "ErrorMessage"]
STEP_COLUMNS = ["StepLogId", "RunId", "StepName", "ProcedureName", "TargetSchema", "StepStatus",
                "StartTime", "EndTime", "DurationSeconds", "ErrorMessage"]
COUNT_COLUMNS = ["CountLogId", "StepLogId", "TableName", "RowCountValue", "LoggedAt"]


def recent_runs(runs: DataFrame, n: int = 20) -> DataFrame:
    """The n runs with the highest RunId, newest first (a top-k, no full sort)."""
    return runs.orderBy(F.desc("RunId")).limit(n).select(*RUN_COLUMNS)


def recent_steps(steps: DataFrame, n: int = 50) -> DataFrame:
    return steps.orderBy(F.desc("StepLogId")).limit(n).select(*STEP_COLUMNS)


def recent_table_counts(counts: DataFrame, n: int = 50) -> DataFrame:
    return counts.orderBy(F.desc("CountLogId")).limit(n).select(*COUNT_COLUMNS)


def run_summary(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per (run, step); a run without steps keeps one row of NULL step columns."""
    r = runs.select("RunId", "PipelineName", "RunStatus",
                    F.col("StartTime").alias("RunStartTime"), F.col("EndTime").alias("RunEndTime"),
                    F.col("DurationSeconds").alias("RunDurationSeconds"), "ServerName",
                    "DatabaseName", "LoginName", "HostName", "ApplicationName",
                    F.col("ErrorMessage").alias("RunErrorMessage"))
    s = steps.select(F.col("RunId").alias("_rid"), "StepLogId", "StepName", "ProcedureName",
                     "TargetSchema", "StepStatus", F.col("StartTime").alias("StepStartTime"),
                     F.col("EndTime").alias("StepEndTime"),
                     F.col("DurationSeconds").alias("StepDurationSeconds"), "RowsInserted",
                     "RowsUpdated", "RowsDeleted", F.col("ErrorMessage").alias("StepErrorMessage"))
    return r.join(s, r["RunId"] == s["_rid"], "left").drop("_rid")


def recent_run_summary(summary: DataFrame, n: int = 100) -> DataFrame:
    return summary.orderBy(F.desc("RunId"), F.desc_nulls_last("StepLogId")).limit(n)


def _step_stats(steps: DataFrame) -> DataFrame:
    return steps.groupBy(F.col("RunId").alias("_rid")).agg(
        F.count(F.lit(1)).alias("StepCount"),
        F.count_if(F.col("StepStatus") == "Succeeded").alias("SucceededSteps"),
        F.count_if(F.col("StepStatus") == "Failed").alias("FailedSteps"),
        F.count_if(F.col("StepStatus") == "Running").alias("RunningSteps"),
        F.max_by("StepName", "StepLogId").alias("LastStepName"),
        F.max_by("StepStatus", "StepLogId").alias("LastStepStatus"),
        F.sum("DurationSeconds").cast("decimal(18,2)").alias("StepSeconds"))


def _snapshot_rows(steps: DataFrame, counts: DataFrame) -> DataFrame:
    per_step = counts.groupBy(F.col("StepLogId").alias("_sid")).agg(F.count(F.lit(1)).alias("_n"))
    owned = per_step.join(steps.select("StepLogId", "RunId"),
                          per_step["_sid"] == F.col("StepLogId"))
    return owned.groupBy(F.col("RunId").alias("_rid2")).agg(F.sum("_n").alias("SnapshotRows"))


def run_step_rollup(runs: DataFrame, steps: DataFrame, counts: DataFrame) -> DataFrame:
    """Per run: step counts by status, last step reached, step seconds, snapshots."""
    stats = _step_stats(steps)
    snaps = _snapshot_rows(steps, counts)
    out = (runs.select("RunId", "RunStatus")
           .join(stats, F.col("RunId") == stats["_rid"], "left")
           .join(snaps, F.col("RunId") == snaps["_rid2"], "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "RunId", "RunStatus",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("StepCount", "SucceededSteps", "FailedSteps", "RunningSteps")],
        "LastStepName", "StepSeconds", F.coalesce(F.col("SnapshotRows"), zero).alias("SnapshotRows"))


def stalled_runs(runs: DataFrame, steps: DataFrame, as_of=None, threshold_hours: int = 6
                 ) -> DataFrame:
    """Runs still Running at least ``threshold_hours`` after they started.

    ``as_of`` defaults to the latest StartTime in the run log (one scalar).
    """
    if as_of is None:
        as_of = runs.agg(F.max("StartTime").cast("string")).first()[0]
    # passed as text so no time zone of the Python process or session applies; NULL for an empty log
    as_of_col = F.lit(None if as_of is None else str(as_of)).cast("timestamp_ntz")
    ms_open = F.timestamp_diff("MILLISECOND", F.col("StartTime"), as_of_col)
    open_runs = runs.where((F.col("RunStatus") == "Running")
                           & (ms_open >= threshold_hours * 3_600_000))
    stats = _step_stats(steps)
    out = open_runs.join(stats, F.col("RunId") == stats["_rid"], "left")
    return out.select(
        "RunId", "StartTime",
        rounded_ratio(ms_open, F.lit(3_600_000), scale=2, precision=18).alias("HoursOpen"),
        F.coalesce(F.col("StepCount"), F.lit(0).cast("long")).alias("StepCount"),
        "LastStepName", "LastStepStatus")


def table_count_trend(counts: DataFrame) -> DataFrame:
    """Per table: latest and previous snapshot counts and the change.

    The two newest rows per table come from a ranked window whose ``<= 2``
    filter Spark applies map-side, so a table with many snapshots is reduced
    before the shuffle.
    """
    w = Window.partitionBy("TableName").orderBy(F.desc("LoggedAt"), F.desc("CountLogId"))
    top2 = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    latest = top2.groupBy("TableName").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("RowCountValue"))).alias("LatestCount"),
        F.max(F.when(F.col("_rn") == 2, F.col("RowCountValue"))).alias("PreviousCount"),
        F.max(F.when(F.col("_rn") == 1, F.col("LoggedAt"))).alias("LatestLoggedAt"))
    sizes = counts.groupBy(F.col("TableName").alias("_t")).agg(
        F.count(F.lit(1)).alias("Snapshots"))
    out = latest.join(sizes, latest["TableName"] == sizes["_t"])
    return out.select("TableName", "Snapshots", "LatestCount", "PreviousCount",
                      (F.col("LatestCount") - F.col("PreviousCount")).alias("CountChange"),
                      "LatestLoggedAt")


def layer_duration_stats(steps: DataFrame) -> DataFrame:
    """Per step name and start month: steps, failures, hangs, mean and max seconds."""
    return steps.groupBy("StepName", F.date_format("StartTime", "yyyy-MM").alias("StartMonth")).agg(
        F.count(F.lit(1)).alias("Steps"),
        F.count_if(F.col("StepStatus") == "Failed").alias("FailedSteps"),
        F.count_if(F.col("StepStatus") == "Running").alias("RunningSteps"),
        F.avg(F.col("DurationSeconds").cast("double")).alias("AvgSeconds"),
        F.max("DurationSeconds").alias("MaxSeconds"))


def failure_reason(msg) -> object:
    """Error text up to its first period or line break, space-trimmed, 200 characters."""
    head = F.regexp_extract(msg, r"^([^.\r\n]*)", 1)
    return F.when(msg.isNotNull(), F.substring(F.trim(head), 1, 200))


def step_failure_reasons(steps: DataFrame) -> DataFrame:
    failed = steps.where(F.col("StepStatus") == "Failed")
    return failed.groupBy("StepName", failure_reason(F.col("ErrorMessage")).alias("Reason")).agg(
        F.count(F.lit(1)).alias("Failures"),
        F.count_distinct("RunId").alias("Runs"),
        F.min("StartTime").alias("FirstSeen"),
        F.max("StartTime").alias("LastSeen"))


def with_previous_count(counts: DataFrame) -> DataFrame:
    """Add PreviousRowCount: the count of the same table's snapshot before, by LoggedAt and CountLogId.

    Snapshots are ordered month by month, and a month's first one takes over the last count
    of the month before it, so that no task holds the whole history of a table.
    """
    dated = counts.withColumn("_month", F.date_trunc("month", "LoggedAt"))
    within = Window.partitionBy("TableName", "_month").orderBy("LoggedAt", "CountLogId")
    lasts = dated.groupBy("TableName", "_month").agg(
        F.max_by("RowCountValue", F.struct("LoggedAt", "CountLogId")).alias("_last"))
    earlier = lasts.withColumn("_carried", F.lag("_last").over(Window.partitionBy("TableName").orderBy("_month"))).drop("_last")
    placed = dated.withColumn("_place", F.row_number().over(within)).withColumn("_before", F.lag("RowCountValue").over(within))
    return placed.join(earlier, ["TableName", "_month"]).withColumn(
        "PreviousRowCount", F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_before"))).select(
        *counts.columns, "PreviousRowCount")


def row_count_drift(counts: DataFrame, steps: DataFrame, threshold: str = "0.1") -> DataFrame:
    """Snapshots whose count moved more than ``threshold`` from the table's previous one."""
    ratio = rounded_ratio(F.col("RowCountValue") - F.col("PreviousRowCount"),
                          F.col("PreviousRowCount"), scale=4, precision=18)
    flagged = with_previous_count(counts).withColumn("ChangeRatio", ratio).where(
        (F.abs(F.col("ChangeRatio")) > F.lit(threshold).cast("decimal(18,4)"))
        | ((F.col("PreviousRowCount") == 0) & (F.col("RowCountValue") != 0)))
    owners = steps.select(F.col("StepLogId").alias("_sid"), "RunId")
    out = flagged.join(owners, flagged["StepLogId"] == owners["_sid"], "left")
    return out.select("CountLogId", "TableName", "RunId", "LoggedAt", "RowCountValue",
                      "PreviousRowCount", "ChangeRatio")


def snapshots_by_run(runs: DataFrame, steps: DataFrame, counts: DataFrame) -> DataFrame:
    """Every run's steps and the row counts that they logged; a step without any keeps one row."""
    return (runs.select("RunId", "RunStatus").join(steps.select("RunId", "StepLogId", "StepName", "StepStatus"), "RunId")
            .join(counts.select("StepLogId", "TableName", "RowCountValue"), "StepLogId", "left").drop("StepLogId"))
