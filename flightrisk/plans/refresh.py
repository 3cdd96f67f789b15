"""Full refresh with run logging: files -> bronze -> silver -> platinum.

Run history is kept as append-only event tables (a start and an end event per
run and per step, plus row-count snapshots); the run and step logs are folded
from them on read, because Parquet rows cannot be updated in place.
"""

from __future__ import annotations

import datetime as dt
import getpass
import socket

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from flightrisk import storage
from flightrisk.functions.risk import rounded_ratio
from flightrisk.plans import quality
from flightrisk.plans.warehouse import (BRONZE_TABLES, LayerFailed, Warehouse, load_platinum,
                                        load_silver, now_seconds)
from flightrisk.sources.files import scan_csv, scan_json_array

PIPELINE = "incident_warehouse_refresh"
ERROR_WIDTH = 4000

RUN_EVENT = StructType([
    StructField("RunId", LongType()), StructField("PipelineName", StringType()),
    StructField("Event", StringType()), StructField("EventTime", TimestampNTZType()),
    StructField("RunStatus", StringType()), StructField("ServerName", StringType()),
    StructField("DatabaseName", StringType()), StructField("LoginName", StringType()),
    StructField("HostName", StringType()), StructField("ApplicationName", StringType()),
    StructField("ErrorMessage", StringType()),
])
STEP_EVENT = StructType([
    StructField("StepLogId", LongType()), StructField("RunId", LongType()),
    StructField("StepName", StringType()), StructField("ProcedureName", StringType()),
    StructField("TargetSchema", StringType()), StructField("Event", StringType()),
    StructField("EventTime", TimestampNTZType()), StructField("StepStatus", StringType()),
    StructField("RowsInserted", LongType()), StructField("RowsUpdated", LongType()),
    StructField("RowsDeleted", LongType()), StructField("ErrorMessage", StringType()),
])
COUNT_EVENT = StructType([
    StructField("CountLogId", LongType()), StructField("StepLogId", LongType()),
    StructField("TableName", StringType()), StructField("RowCountValue", LongType()),
    StructField("LoggedAt", TimestampNTZType()),
])
VERSION_EVENT = StructType([
    StructField("StepLogId", LongType()), StructField("Layer", StringType()), StructField("Folder", StringType()),
])
STEPS = {"bronze": ("Bronze", "bronze.load_bronze"),
         "silver": ("Silver", "silver.load_silver"),
         "platinum": ("Platinum", "platinum.load_platinum")}


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunHistory:
    """Append-only run, step and row-count events below ``<root>/etl``."""

    def __init__(self, wh: Warehouse):
        self.spark = wh.spark
        self.wh = wh
        self.root = f"{wh.root}/etl"

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if storage.exists(self.spark, self._path(name)):
            return self.spark.read.schema(schema).parquet(self._path(name))
        return self.spark.createDataFrame([], schema)

    def _append(self, name: str, rows: list[tuple], schema: StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            self._path(name))

    def _next_id(self, name: str, schema: StructType, column: str) -> int:
        top = self._read(name, schema).agg(F.max(column)).first()[0]
        return (top or 0) + 1

    def context(self) -> tuple:
        sc = self.spark.sparkContext
        return (sc.master, self.wh.root, getpass.getuser(), socket.gethostname(), sc.appName)

    def start_run(self, pipeline: str = PIPELINE) -> int:
        run_id = self._next_id("run_events", RUN_EVENT, "RunId")
        self._append("run_events", [(run_id, pipeline, "start", _now(), "Running",
                                     *self.context(), None)], RUN_EVENT)
        return run_id

    def end_run(self, run_id: int, status: str, error: str | None = None) -> None:
        self._append("run_events", [(run_id, None, "end", _now(), status, None, None, None, None,
                                     None, error)], RUN_EVENT)

    def start_step(self, run_id: int, layer: str) -> int:
        step_id = self._next_id("step_events", STEP_EVENT, "StepLogId")
        name, proc = STEPS[layer]
        self._append("step_events", [(step_id, run_id, name, proc, layer, "start", _now(),
                                      "Running", None, None, None, None)], STEP_EVENT)
        return step_id

    def end_step(self, step_id: int, run_id: int, status: str, rows: int | None = None,
                 error: str | None = None) -> None:
        self._append("step_events", [(step_id, run_id, None, None, None, "end", _now(), status,
                                      rows, None, None, error)], STEP_EVENT)

    def log_counts(self, step_id: int, counts: dict[str, int]) -> None:
        first = self._next_id("table_counts", COUNT_EVENT, "CountLogId")
        at = _now()
        rows = [(first + i, step_id, name, int(n), at) for i, (name, n) in enumerate(counts.items())]
        self._append("table_counts", rows, COUNT_EVENT)

    def log_versions(self, step_id: int, layer: str, folders: set[str]) -> None:
        if folders:
            self._append("versions", [(step_id, layer, folder) for folder in sorted(folders)], VERSION_EVENT)

    def layer_files(self) -> DataFrame:
        """One row per data file that the logged steps wrote and that still exists."""
        rows = []
        for step_id, layer, folder in map(tuple, self._read("versions", VERSION_EVENT).orderBy("StepLogId", "Folder").collect()):
            for name, size, written in storage.list_files(self.spark, folder):
                table, file = name.rsplit("/", 1)
                if not file.startswith(("_", ".")):
                    at = dt.datetime.fromtimestamp(written / 1000, dt.timezone.utc).replace(tzinfo=None)
                    rows.append((len(rows) + 1, step_id, f"{layer}.{table}", file, folder, size, at))
        return self.spark.createDataFrame(rows, "FileId long, StepLogId long, TableName string, FileName string, "
                                                "Folder string, SizeBytes long, WrittenAt timestamp_ntz")

    def run_log(self) -> DataFrame:
        return fold_run_events(self._read("run_events", RUN_EVENT))

    def step_log(self) -> DataFrame:
        return fold_step_events(self._read("step_events", STEP_EVENT))

    def table_count_log(self) -> DataFrame:
        return self._read("table_counts", COUNT_EVENT)


def _duration(start, end):
    ms = F.timestamp_diff("MILLISECOND", start, end)
    return rounded_ratio(ms, F.lit(1000), scale=2, precision=18)


def fold_run_events(events: DataFrame) -> DataFrame:
    """One row per run: Running until an end event gives Succeeded or Failed."""
    starts = events.where(F.col("Event") == "start")
    ends = events.where(F.col("Event") == "end").groupBy(F.col("RunId").alias("_rid")).agg(
        F.max_by("EventTime", "EventTime").alias("EndTime"),
        F.max_by("RunStatus", "EventTime").alias("_status"),
        F.max_by("ErrorMessage", "EventTime").alias("_error"))
    runs = starts.join(ends, starts["RunId"] == ends["_rid"], "left")
    return runs.select(
        "RunId", "PipelineName", F.coalesce("_status", F.lit("Running")).alias("RunStatus"),
        F.col("EventTime").alias("StartTime"), "EndTime",
        _duration(F.col("EventTime"), F.col("EndTime")).alias("DurationSeconds"),
        "ServerName", "DatabaseName", "LoginName", "HostName", "ApplicationName",
        F.substring("_error", 1, ERROR_WIDTH).alias("ErrorMessage"),
        F.col("EventTime").alias("CreatedAt"))


def fold_step_events(events: DataFrame) -> DataFrame:
    """One row per step, as ``fold_run_events`` does for runs."""
    starts = events.where(F.col("Event") == "start")
    ends = events.where(F.col("Event") == "end").groupBy(F.col("StepLogId").alias("_sid")).agg(
        F.max_by("EventTime", "EventTime").alias("EndTime"),
        F.max_by("StepStatus", "EventTime").alias("_status"),
        F.max_by("RowsInserted", "EventTime").alias("_ins"),
        F.max_by("ErrorMessage", "EventTime").alias("_error"))
    steps = starts.join(ends, starts["StepLogId"] == ends["_sid"], "left")
    return steps.select(
        "StepLogId", "RunId", "StepName", "ProcedureName", "TargetSchema",
        F.coalesce("_status", F.lit("Running")).alias("StepStatus"),
        F.col("EventTime").alias("StartTime"), "EndTime",
        _duration(F.col("EventTime"), F.col("EndTime")).alias("DurationSeconds"),
        F.col("_ins").alias("RowsInserted"), F.lit(None).cast("long").alias("RowsUpdated"),
        F.lit(None).cast("long").alias("RowsDeleted"),
        F.substring("_error", 1, ERROR_WIDTH).alias("ErrorMessage"),
        F.col("EventTime").alias("CreatedAt"))


def land_bronze(wh: Warehouse, paths: dict[str, str]) -> dict[str, int]:
    """Land the three JSON master files and the incident CSV, unchanged, as one layer.

    A malformed record fails the read (and so the layer); a rerun writes a new
    version instead of appending.
    """
    spark = wh.spark
    w = wh.begin("bronze")
    for table in BRONZE_TABLES:
        reader = scan_csv if table == "incident_reports" else scan_json_array
        w.write(table, reader(spark, paths[table], table))
    counts = w.counts()
    w.commit()
    return counts


def layer_counts_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "Layer string, TableName string, RowCount bigint")


def refresh_warehouse(wh: Warehouse, paths: dict[str, str], load_time: str | None = None
                      ) -> DataFrame:
    """Run bronze, silver and platinum in order with run logging.

    Stops at the first failed layer, logs the failure and raises.  Each layer
    is published only when complete, so readers keep the last good one, and a
    restart simply runs again from the start.
    """
    history = RunHistory(wh)
    run_id = history.start_run()
    load_time = load_time or now_seconds()
    results: list[tuple] = []
    layers = [
        ("bronze", lambda: land_bronze(wh, paths)),
        ("silver", lambda: load_silver(wh, lambda t: wh.table("bronze", t), load_time)),
        ("platinum", lambda: load_platinum(wh, wh.silver(), check=quality.star_violations)),
    ]
    try:
        for layer, run in layers:
            step_id, before = history.start_step(run_id, layer), set(wh.written)
            try:
                counts = run()
            except Exception as exc:
                history.log_versions(step_id, layer, wh.written - before)
                history.end_step(step_id, run_id, "Failed", error=str(exc)[:ERROR_WIDTH])
                raise
            history.log_versions(step_id, layer, wh.written - before)
            history.end_step(step_id, run_id, "Succeeded", rows=sum(counts.values()))
            history.log_counts(step_id, {f"{layer}.{t}": n for t, n in counts.items()})
            results += [(layer, t, n) for t, n in counts.items()]
    except Exception as exc:
        history.end_run(run_id, "Failed", str(exc)[:ERROR_WIDTH])
        raise LayerFailed(f"refresh run {run_id} failed: {exc}") from exc
    history.end_run(run_id, "Succeeded")
    return layer_counts_frame(wh.spark, results)
