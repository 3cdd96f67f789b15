"""Runnable jobs: each takes a session and the folder of raw input tables.

``source_dir`` holds one Parquet file per raw table (``ref_operator.parquet``,
``incident_reports.parquet``, ..., ``run_log.parquet``).  Jobs that need the
warehouse build it below the shared folder named by ``spark.checkpoint.dir``
(reusing the stored layers while the inputs and this code are unchanged) and
then read the stored layers, exactly as a reporting user would after a refresh.

The star built for these jobs is stored whether or not it passes the
constraint checks, because each job's result is defined by its inputs.  It has
a folder of its own: ``load_platinum_job`` and ``refresh_warehouse`` publish a
star only if no check finds a violation, and their readers never see another.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk import storage
from flightrisk.operators.checks import union_all
from flightrisk.plans import (airframes, analytics, approx, audit, catalog, history, linking, ml, quality, reports, retention,
                              star, text, views)
from flightrisk.plans import silver as sv
from flightrisk.plans.merge import apply_incident_batch, merge_incident_batch
from flightrisk.plans.warehouse import BRONZE_TABLES, Warehouse, load_platinum, load_silver, now_seconds, replace_tables
from flightrisk.schemas import LOG_TABLES
from flightrisk.session import shared_dir
from flightrisk.sources.tables import SourceTables


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/flightrisk/warehouse-{digest}"


@cache
def code_digest() -> str:
    """Digest of this library's code and SQL."""
    digest = hashlib.sha1()
    package = Path(__file__).parent
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest of the source files (names, sizes, modification times) and of this library's code."""
    digest = hashlib.sha1(code_digest().encode())
    for name, size, mtime in storage.list_files(spark, source_dir):
        digest.update(f"{name}|{size}|{mtime}\n".encode())
    return digest.hexdigest()


def open_warehouse(spark: SparkSession, source_dir: str, with_star: bool = True) -> Warehouse:
    """The warehouse of ``source_dir``: built once, then reused while nothing changes.

    Each layer is committed with the fingerprint of its input, which is compared on
    every call; a layer with another one is rebuilt.  Jobs that read silver tables alone
    open it without the star, which is then left as it is.
    """
    wh = Warehouse(spark, warehouse_root(spark, source_dir) + "-reports")
    note = f"source {input_fingerprint(spark, source_dir)}"
    if wh.commit_note("silver") != note:
        load_silver(wh, SourceTables(spark, source_dir), note=note)
    if with_star and wh.commit_note("platinum") != note:
        load_platinum(wh, wh.silver(), note=note)
    return wh


def _star(spark, source_dir):
    return open_warehouse(spark, source_dir).star()


def _silver(spark, source_dir):
    return open_warehouse(spark, source_dir, with_star=False).silver()


def _raw(spark, source_dir, *names):
    src = SourceTables(spark, source_dir)
    return {n: src(n) for n in names}


def _logs(spark, source_dir):
    return _raw(spark, source_dir, *LOG_TABLES)


def _count_rows(spark, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "TableName string, RowCount bigint")


# ---------------------------------------------------------------- silver layer

def _replace(spark, source_dir, layer, name, df):
    """Store one table of a layer in place of its earlier contents; the other tables stay."""
    write = Warehouse(spark, warehouse_root(spark, source_dir)).begin(layer)
    stored = write.write(name, df)
    replace_tables(write)
    return stored


def _build_master(spark, source_dir, spec):
    return sv.build_master(SourceTables(spark, source_dir)(spec.raw), spec, now_seconds())


def _master(spec):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _replace(spark, source_dir, "silver", spec.name, _build_master(spark, source_dir, spec))
    job.__name__ = f"silver_{spec.raw[4:]}"
    job.__doc__ = f"Write the {spec.name} table from its own raw table alone."
    return job


silver_operator = _master(sv.OPERATOR)
silver_airport = _master(sv.AIRPORT)
silver_aircraft = _master(sv.AIRCRAFT)


def silver_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["IncidentReports"]


def load_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver layer from the raw tables and report its row counts."""
    wh = Warehouse(spark, warehouse_root(spark, source_dir))
    return _count_rows(spark, load_silver(wh, SourceTables(spark, source_dir)))


def load_platinum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver and the star (checked before publishing) and report star row counts."""
    wh = Warehouse(spark, warehouse_root(spark, source_dir))
    load_silver(wh, SourceTables(spark, source_dir))
    return _count_rows(spark, load_platinum(wh, wh.silver(), check=quality.star_violations))


# ---------------------------------------------------------------- star

def _dim(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return open_warehouse(spark, source_dir).table("platinum", name)
    job.__name__ = name
    job.__doc__ = f"The stored {name} table."
    return job


def _entity_dim(name):
    spec = star.ENTITY_BY_NAME[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        members = _build_master(spark, source_dir, sv.SPECS[spec.silver])
        return _replace(spark, source_dir, "platinum", name, star.entity_dimension(members, spec))
    job.__name__ = name
    job.__doc__ = f"Write the {name} table from its master's raw table alone."
    return job


dim_date = _dim("DimDate")
dim_airport = _entity_dim("DimAirport")
dim_operator = _entity_dim("DimOperator")
dim_aircraft = _entity_dim("DimAircraft")
dim_event_type = _dim("DimEventType")
dim_severity = _dim("DimSeverity")
dim_phase_of_flight = _dim("DimPhaseOfFlight")
dim_damage_level = _dim("DimAircraftDamageLevel")
dim_weather = _dim("DimWeatherCondition")
dim_reported_by = _dim("DimReportedBy")
dim_investigation_status = _dim("DimInvestigationStatus")
fact_incidents = _dim("FactIncidents")


# ---------------------------------------------------------------- reporting views

def _view(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_star(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


operator_safety = _view(reports.operator_safety)
airport_risk = _view(reports.airport_risk)
aircraft_risk = _view(reports.aircraft_risk)
phase_of_flight_risk = _view(reports.phase_of_flight_risk)
weather_impact = _view(reports.weather_impact)
event_type_risk = _view(reports.event_type_risk)
casualty_totals_by_year = _view(reports.casualty_totals_by_year)
incident_detail = _view(reports.incident_detail)
monthly_incident_trend = _view(analytics.monthly_incident_trend)
operator_year_change = _view(analytics.operator_year_change)
top_fatal_operators = _view(analytics.top_fatal_operators)
airport_region_rollup = _view(analytics.airport_region_rollup)
manufacturer_risk = _view(analytics.manufacturer_risk)
fleet_exposure = _view(analytics.fleet_exposure)
alliance_safety = _view(analytics.alliance_safety)


def investigation_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.investigation_backlog(_silver(spark, source_dir)["IncidentReports"])


def publish_reporting_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six reporting views as ``gold.<name>`` and return their totals."""
    views.publish_views(open_warehouse(spark, source_dir))
    return views.view_totals(spark)


# ---------------------------------------------------------------- quality and constraints

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each input table, repeats and NULL keys included."""
    names = ["ref_operator", "ref_airport", "ref_aircraft", "incident_reports",
             "incident_report_updates", *LOG_TABLES]
    tables = _raw(spark, source_dir, *names)
    return union_all([tables[n].agg(F.count(F.lit(1)).alias("RowCount")).select(
        F.lit(n).alias("TableName"), "RowCount") for n in names])


def bronze_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_quality_report(_raw(spark, source_dir, *quality.BRONZE_KEYS))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_quality_report(_silver(spark, source_dir))


def platinum_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.platinum_quality_report(_star(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_keys(_silver(spark, source_dir), _star(spark, source_dir),
                                     _logs(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_star(spark, source_dir), _logs(spark, source_dir))


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_column_rules(_silver(spark, source_dir), _star(spark, source_dir),
                                      _logs(spark, source_dir))


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the raw, silver and star tables."""
    layers = {"bronze": _raw(spark, source_dir, *BRONZE_TABLES), "silver": _silver(spark, source_dir),
              "platinum": _star(spark, source_dir)}
    return catalog.warehouse_catalog({f"{layer}.{name}": df for layer, tables in layers.items() for name, df in tables.items()})


# ---------------------------------------------------------------- audits

def aircraft_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return airframes.aircraft_history(_raw(spark, source_dir, "ref_aircraft")["ref_aircraft"])


def bronze_silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.bronze_silver_reconciliation(
        _raw(spark, source_dir, *sv.SPEC_BY_RAW), {name: df.count() for name, df in _silver(spark, source_dir).items()})


def incident_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw incident rows, written to a quarantine table beside silver."""
    wh = open_warehouse(spark, source_dir)
    rejects = audit.incident_rejects(_raw(spark, source_dir, "incident_reports")["incident_reports"])
    w = wh.begin("quarantine")
    stored = w.write("IncidentRejects", rejects)
    w.commit()
    return stored


def unparsed_event_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.unparsed_event_dates(_raw(spark, source_dir, "incident_reports")["incident_reports"])


def unmatched_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.unmatched_references(_silver(spark, source_dir))


def master_override_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.master_override_audit(
        _raw(spark, source_dir, "incident_reports")["incident_reports"],
        _silver(spark, source_dir)["RefAircraft"])


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.category_value_counts(_silver(spark, source_dir)["IncidentReports"])


def master_value_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.master_value_conflicts(
        _raw(spark, source_dir, "ref_operator", "ref_airport", "ref_aircraft"),
        _silver(spark, source_dir))


def cleaned_updates(spark: SparkSession, source_dir: str, load_time: str | None = None
                    ) -> DataFrame:
    """The update batch cleaned by the silver incident rules (same aircraft master)."""
    updates = _raw(spark, source_dir, "incident_report_updates")["incident_report_updates"]
    return sv.build_incidents(updates, _silver(spark, source_dir)["RefAircraft"],
                              load_time or now_seconds())


def incident_update_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.incident_update_changes(_silver(spark, source_dir)["IncidentReports"],
                                         cleaned_updates(spark, source_dir))


def reporting_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.reporting_lag(_raw(spark, source_dir, "incident_reports")["incident_reports"])


# ---------------------------------------------------------------- run history

def _hist(fn, *tables):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        logs = _logs(spark, source_dir)
        return fn(*[logs[t] for t in tables])
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


recent_runs = _hist(history.recent_runs, "run_log")
recent_steps = _hist(history.recent_steps, "step_log")
recent_table_counts = _hist(history.recent_table_counts, "step_table_count_log")
run_summary = _hist(history.run_summary, "run_log", "step_log")
run_step_rollup = _hist(history.run_step_rollup, "run_log", "step_log", "step_table_count_log")
stalled_runs = _hist(history.stalled_runs, "run_log", "step_log")
table_count_trend = _hist(history.table_count_trend, "step_table_count_log")
layer_duration_stats = _hist(history.layer_duration_stats, "step_log")
step_failure_reasons = _hist(history.step_failure_reasons, "step_log")
row_count_drift = _hist(history.row_count_drift, "step_table_count_log", "step_log")


def recent_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = _logs(spark, source_dir)
    return history.recent_run_summary(history.run_summary(logs["run_log"], logs["step_log"]))


def layer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _raw(spark, source_dir, "step_log", "step_table_count_log", "layer_files")
    return retention.layer_versions(*tables.values())


def expire_layer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that retention removes when each layer keeps its current version only."""
    return retention.expired_files(*_raw(spark, source_dir, "step_log", "layer_files").values())


# ---------------------------------------------------------------- merges

def upsert_incident_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the update batch into a silver layer of its own and return the merged table.

    The merge works on a branch, so the reporting warehouse of the same source is left as
    loaded.  The merged table is published only once it is completely written.
    """
    updates = _raw(spark, source_dir, "incident_report_updates")["incident_report_updates"]
    return merge_incident_batch(_branch(spark, source_dir, "merge"), updates)


def _branch(spark, source_dir, name):
    return open_warehouse(spark, source_dir).branch(f"{warehouse_root(spark, source_dir)}-{name}-{uuid.uuid4().hex[:8]}")


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the update batch to a branch of the whole warehouse and return its fact."""
    updates = _raw(spark, source_dir, "incident_report_updates")["incident_report_updates"]
    return apply_incident_batch(_branch(spark, source_dir, "incremental"), updates)


# ---------------------------------------------------------------- approximate, graph, text

def _incident_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_silver(spark, source_dir)["IncidentReports"])
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


approx_aircraft_per_operator = _view(approx.approx_aircraft_per_operator)
approx_casualty_quantiles = _view(approx.approx_casualty_quantiles)
heavy_hitter_airports = _view(approx.heavy_hitter_airports)
incident_occurrence_linking = _incident_job(linking.incident_occurrence_linking)
narrative_near_duplicates = _incident_job(text.narrative_near_duplicates)
narrative_topics = _incident_job(text.narrative_topics)
severity_classifier = _incident_job(ml.severity_classifier)
