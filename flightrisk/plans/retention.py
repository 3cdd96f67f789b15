"""Versions of the warehouse layers: what each step wrote, what is current, and what may go.

A version is the set of files that one layer step wrote.  Its status follows from the log: a
step that succeeded committed it; one that still runs, with no step after it, has it open;
any other abandoned it.  The latest committed version with files of each step name is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightrisk import storage
from flightrisk.plans.refresh import RunHistory
from flightrisk.plans.warehouse import Warehouse


def versions(steps: DataFrame, files: DataFrame, keep: int = 1) -> DataFrame:
    """(StepLogId, RunId, StepName, StartTime, VersionStatus, Kept) of each version in ``files``.

    ``Kept`` marks the latest ``keep`` committed versions of each step name.
    """
    if keep < 1:
        raise ValueError("at least the current version of each layer must stay")
    last = steps.agg(F.max(F.struct("StartTime", "StepLogId"))["StepLogId"]).first()[0]
    status = (F.when(F.col("StepStatus") == "Succeeded", "Committed")
              .when((F.col("StepStatus") == "Running") & (F.col("StepLogId") == F.lit(last)), "Open").otherwise("Abandoned"))
    found = files.select("StepLogId").distinct().join(
        steps.select("StepLogId", "RunId", "StepName", "StartTime", "StepStatus"), "StepLogId", "left").withColumn("VersionStatus", status)
    newest = Window.partitionBy("StepName").orderBy(F.desc("StartTime"), F.desc("StepLogId"))
    kept = (found.where("VersionStatus = 'Committed'").withColumn("_place", F.row_number().over(newest))
            .where(F.col("_place") <= keep).select("StepLogId", F.lit(True).alias("Kept")))
    return found.drop("StepStatus").join(kept, "StepLogId", "left").withColumn("Kept", F.coalesce("Kept", F.lit(False)))


def layer_versions(steps: DataFrame, counts: DataFrame, files: DataFrame) -> DataFrame:
    """One row per version and table: its status, files, rows and bytes, and the row count that the step logged."""
    stored = files.groupBy("StepLogId", "TableName").agg(
        F.count("*").alias("FileCount"), F.sum(F.coalesce("RecordCount", F.lit(0))).alias("RowCount"),
        F.count_if(F.col("RecordCount").isNull()).alias("UnreadableFiles"), F.sum("SizeBytes").alias("SizeBytes"))
    logged = counts.groupBy("StepLogId", "TableName").agg(
        F.max_by("RowCountValue", F.struct("LoggedAt", "CountLogId")).alias("LoggedRowCount"))
    return (stored.join(versions(steps, files), "StepLogId").join(logged, ["StepLogId", "TableName"], "left")
            .select("StepLogId", "TableName", "RunId", "StepName", "StartTime", "VersionStatus", F.col("Kept").alias("IsCurrent"),
                    "FileCount", "RowCount", "UnreadableFiles", "SizeBytes", "LoggedRowCount"))


def expired_files(steps: DataFrame, files: DataFrame, keep: int = 1) -> DataFrame:
    """Files of versions that are neither open nor among the latest ``keep`` committed ones, with the reason."""
    gone = versions(steps, files, keep).where("VersionStatus != 'Open' and not Kept").select(
        "StepLogId", F.when(F.col("VersionStatus") == "Committed", "superseded").otherwise("abandoned").alias("Reason"))
    return files.join(gone, "StepLogId").select("FileId", "StepLogId", "TableName", "FileName", "SizeBytes", "Reason")


def expire(wh: Warehouse, keep: int = 1) -> DataFrame:
    """Delete expired versions that ``wh`` itself wrote and list their files.

    Folders that an earlier process wrote stay, as do versions of which a current table is
    still part.
    """
    history = RunHistory(wh)
    current = {folder for layer in wh.state().values() for folder in layer["tables"].values()}
    free = [folder for folder in wh.written if not any(table.startswith(f"{folder}/") for table in current)]
    files = history.layer_files()
    listed = expired_files(history.step_log(), files, keep).join(
        files.where(F.col("Folder").isin(free)).select("FileId", "Folder"), "FileId")
    gone = listed.collect()
    for folder in sorted({row.Folder for row in gone}):
        storage.delete_folder(wh.spark, folder)
        wh.written.discard(folder)
    return wh.spark.createDataFrame(gone, listed.schema).drop("Folder")
