"""Keep silver incidents, the operator safety view and daily counts current
from an append-only stream of raw incident report files.

Each micro-batch is merged into the stored tables by DataFrame operations alone:

* the raw rows of the batch are reduced to one per incident and compared with the
  stored row of the same incident, by the choice order of the silver layer;
* the incidents of a batch are stored once, in a folder of their own; a short list tells
  which rows of which batch are outdated, and readers leave those out;
* the yearly risk sums and the daily counts gain the new values of changed incidents
  and lose the old ones, so that an incident moves between groups and is never counted
  twice.  Counts are by event date, however late a report comes.

All that a batch wrote takes effect at once, by a small commit file that names the
folders in use.  A batch that is replayed after its commit is skipped; one that
failed before it leaves nothing that readers see.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk import storage
from flightrisk.functions.risk import (SEVERITY_BUCKETS, has_casualties, has_fatalities,
                                       has_injuries, mask_label)
from flightrisk.operators.aggregates import finish_risk
from flightrisk.operators.dedupe import is_preferred
from flightrisk.operators.joins import lookup
from flightrisk.plans import silver as sv
from flightrisk.plans.warehouse import now_seconds
from flightrisk.schemas import RAW_COLUMNS, raw_schema

RAW = RAW_COLUMNS["incident_reports"]
BUCKETS = 16

RISK_SUMS = ["IncidentCount", "TotalInjuries", "TotalFatalities", "InjuryIncidentCount",
             "FatalIncidentCount", "CasualtyIncidentCount",
             *[f"{s.title()}SeverityIncidentCount" for s in SEVERITY_BUCKETS],
             "UnknownSeverityIncidentCount"]
DAILY_SUMS = ["IncidentCount", "FatalIncidentCount"]


def silver_candidates(batch: DataFrame, aircraft: DataFrame, load_time: str) -> DataFrame:
    """Silver rows of the raw rows that a batch prefers, each with its raw row in ``raw``."""
    kept = sv.kept_raw_rows(batch, sv.INCIDENTS)
    cleaned = kept.select(*sv.cleaned_columns(sv.INCIDENTS), F.struct(*RAW).alias("raw"))
    return sv.stamp_load_time(sv.apply_master_override(cleaned, aircraft), load_time)


def changed_incidents(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(new, old) for each candidate that is new or preferred to its stored row; ``old`` is null for new ones."""
    new = candidates.select(F.struct(*candidates.columns).alias("new"))
    if stored is None:
        return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    # only stored rows of incidents in the batch are moved to the join
    met = stored.join(candidates.select("IncidentId"), "IncidentId", "left_semi")
    old = met.select(F.struct(*candidates.columns).alias("old"))
    wins = is_preferred("new.raw", "old.raw", RAW, sv.INCIDENTS.key, "created_at", list(sv.INCIDENTS.created_formats))
    return (new.join(old, F.col("new.IncidentId") == F.col("old.IncidentId"), "left")
            .where(F.col("old").isNull() | wins))


def _risk_terms(silver_rows: DataFrame, sign: int, operators: DataFrame) -> DataFrame:
    d = F.col("EventDate")
    year = F.when(d.isNotNull() & (d != F.lit("1900-01-01").cast("date")), F.year(d)).otherwise(1900)
    inj, fat, sev = F.col("InjuriesCount"), F.col("FatalitiesCount"), F.col("SeverityLevel")
    folded = F.upper(F.rtrim(sev))
    s = F.lit(sign).cast("long")

    def flag(cond):
        return F.when(cond, s).otherwise(F.lit(0).cast("long"))

    keyed = lookup(silver_rows, operators.select(F.col("OperatorCode").alias("_oc"),
                                                 F.col("OperatorKey").alias("_ok")),
                   "OperatorCode", "_oc", salt_col="IncidentId")
    cols = [year.cast("int").alias("IncidentYear"),
            F.coalesce(F.col("_ok"), F.lit(-1)).cast("int").alias("OperatorKey"),
            s.alias("IncidentCount"),
            (F.coalesce(inj, F.lit(0)) * s).alias("TotalInjuries"),
            (F.coalesce(fat, F.lit(0)) * s).alias("TotalFatalities"),
            flag(has_injuries(inj)).alias("InjuryIncidentCount"),
            flag(has_fatalities(fat)).alias("FatalIncidentCount"),
            flag(has_casualties(inj, fat)).alias("CasualtyIncidentCount")]
    cols += [flag(folded == label).alias(f"{label.title()}SeverityIncidentCount")
             for label in SEVERITY_BUCKETS]
    cols.append(flag(sev.isNull() | (folded == "UNKNOWN")).alias("UnknownSeverityIncidentCount"))
    return keyed.select(*cols)


def _daily_terms(silver_rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign).cast("long")
    return silver_rows.where(F.col("EventDate").isNotNull()).select(
        "EventDate", s.alias("IncidentCount"),
        F.when(has_fatalities(F.col("FatalitiesCount")), s).otherwise(F.lit(0).cast("long"))
        .alias("FatalIncidentCount"))


def _summed(terms: list[DataFrame], keys: list[str], sums: list[str]) -> DataFrame:
    """Sums by ``keys`` over all ``terms``, without groups that no incident belongs to any more."""
    together = terms[0]
    for more in terms[1:]:
        together = together.unionByName(more)
    return (together.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
            .where(F.col("IncidentCount") > 0))


class IncidentStream:
    """One incident stream, with its stored tables and progress below ``root``.

    At most ``buckets`` folders hold the incidents; this is fixed by the first batch.  A
    batch that finds them all in use first merges them into one, without outdated rows, so
    a larger number writes less and a smaller one is read faster.  Merged folders that a
    run of this object wrote are removed one batch later, so a reader should finish, or ask
    again, before two more batches are in.
    """

    def __init__(self, spark: SparkSession, root: str, aircraft: DataFrame, operators: DataFrame,
                 buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.aircraft = aircraft
        self.operators = operators
        self.buckets = buckets
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit(self) -> dict | None:
        """What the newest finished batch published."""
        names = [name for name, _, _ in storage.list_files(self.spark, self.path("commits")) if name[0] != "."]
        return json.loads(storage.read_marker(self.spark, self.path(f"commits/{max(names)}"))) if names else None

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*map(self.path, folders))

    def _stored_rows(self, commit: dict) -> DataFrame:
        """All stored silver incidents with their raw rows, outdated ones too; ``batch`` names their folder."""
        return self.spark.read.option("basePath", self.path("incidents")).parquet(*map(self.path, commit["incidents"]))

    def _incidents(self, commit: dict) -> DataFrame:
        """Stored silver incidents with their raw rows."""
        rows = self._stored_rows(commit)
        return rows.join(self._read(*commit["outdated"]), ["IncidentId", "batch"], "left_anti") if commit["outdated"] else rows

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""
        last = self._commit()
        if last and last["batch"] >= batch_id:
            return
        buckets = last["buckets"] if last else self.buckets
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.option("compression", "zstd").parquet(self.path(name))
            return self._read(name)

        replaced = []
        if last and len(last["incidents"]) >= buckets:
            merged = f"incidents/batch=merged-{folder}"
            stored(self._incidents(last).drop("batch"), merged)
            replaced, self._made = last["incidents"], self._made | {merged}
            last = last | {"incidents": [merged], "outdated": []}

        place = f"incidents/batch={folder}"
        candidates = stored(silver_candidates(batch, self.aircraft, now_seconds()), place)
        commit = {"incidents": [place], "outdated": []}
        new, before = candidates, lambda name: []
        gone = []
        if last:
            # whole rows are compared only for incidents that are stored already; storing their
            # ids first tells Spark how few they are
            ids = candidates.select("IncidentId")
            met = stored(self._incidents(last).select("IncidentId", "batch").join(ids, "IncidentId", "left_semi"), f"{folder}/met")
            changes = stored(changed_incidents(candidates.join(met, "IncidentId", "left_semi"),
                                               self._stored_rows(last).join(met, ["IncidentId", "batch"], "left_semi")),
                             f"{folder}/changes")
            won = changes.select("new.IncidentId", F.lit(True).alias("won"))
            outdated = stored(met.join(won, "IncidentId", "left").select(
                "IncidentId", F.when(F.col("won"), F.col("batch")).otherwise(F.lit(folder)).alias("batch")), f"{folder}/outdated")
            new = candidates.join(outdated.where(F.col("batch") == folder), "IncidentId", "left_anti")
            gone = [changes.select("old.*")]
            commit = {"incidents": [*last["incidents"], place], "outdated": [*last["outdated"], f"{folder}/outdated"]}
            before = lambda name: [self._read(last[name])]

        stored(_summed([*before("safety"), _risk_terms(new, 1, self.operators), *[_risk_terms(old, -1, self.operators) for old in gone]],
                       ["IncidentYear", "OperatorKey"], RISK_SUMS), f"{folder}/safety")
        stored(_summed([*before("daily"), _daily_terms(new, 1), *[_daily_terms(old, -1) for old in gone]], ["EventDate"], DAILY_SUMS),
               f"{folder}/daily")

        storage.write_whole(self.spark, self.path(f"commits/{batch_id:012d}.json"), json.dumps(commit | {
            "batch": batch_id, "buckets": buckets, "safety": f"{folder}/safety", "daily": f"{folder}/daily"}))
        for name in self._replaced:
            storage.delete_folder(self.spark, self.path(name))
        self._replaced = [name for name in replaced if name in self._made]
        self._made = (self._made - set(replaced)) | {place}

    def run(self, source: str, max_files_per_trigger: int | None = 1) -> None:
        """Process every file now available under ``source`` (a path or glob), then stop.

        A batch takes ``max_files_per_trigger`` files, or all of them if that is None.
        """
        limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
        stream = self.spark.readStream.schema(raw_schema("incident_reports")).options(**limit).parquet(source)
        query = (stream.writeStream.foreachBatch(self.sink)
                 .option("checkpointLocation", self.path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _published(self) -> dict:
        commit = self._commit()
        if commit is None:
            raise ValueError(f"{self.root}: no batch has been processed yet")
        return commit

    def silver_incidents(self) -> DataFrame:
        """The stored silver incidents, one row for each incident seen so far."""
        return self._incidents(self._published()).select(*sv.INCIDENTS.columns)

    def operator_safety(self) -> DataFrame:
        """The yearly operator safety view from the stored sums."""
        totals = self._read(self._published()["safety"])
        attrs = self.operators.select(
            F.col("OperatorKey").alias("_mk"), "OperatorCode",
            mask_label(F.col("OperatorName"), "Unknown Operator").alias("OperatorName"),
            "OperatorType", F.col("Country").alias("OperatorCountry"), "Alliance",
            F.col("IsActive").alias("OperatorIsActive"))
        out = lookup(totals, attrs, "OperatorKey", "_mk")
        return finish_risk(out, ["IncidentYear", "OperatorKey", "OperatorCode", "OperatorName",
                                 "OperatorType", "OperatorCountry", "Alliance",
                                 "OperatorIsActive"])

    def daily_incident_counts(self) -> DataFrame:
        """Incidents and fatal incidents of each event date, from the stored counts."""
        return self._read(self._published()["daily"])
