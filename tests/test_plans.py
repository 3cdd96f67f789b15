"""Physical plans of the hot paths have the intended shape."""

from flightrisk import jobs
from flightrisk.plans import audit, reports
from flightrisk.plans import silver as sv
from flightrisk.plans.audit import incident_update_changes
from flightrisk.plans.silver import INCIDENTS, kept_raw_rows
from flightrisk.schemas import RAW_COLUMNS, raw_schema
from flightrisk.sources.tables import SourceTables
from tests.helpers import raw_frame, write_source


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_use_broadcast_joins_partial_aggregation_and_no_python(spark, sf_small):
    star = jobs.open_warehouse(spark, sf_small).star()
    df = reports.operator_safety(star)
    df.collect()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "BroadcastHashJoin" in text
    assert "partial_count" in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<DateKey:int,OperatorKey:int,SeverityKey:int,InjuriesCount:int,FatalitiesCount:int>" in text


def test_a_master_and_its_dimension_need_only_their_own_raw_table(spark, scratch):
    # made-up operators
    raw = raw_frame(spark, "ref_operator", ["operator_code", "operator_name"], [[" b1 ", "Beta"], ["a1", "Alpha"]])
    source = write_source(spark, f"{scratch}/raw", {"ref_operator": raw})
    silver = {(r["OperatorCode"], r["OperatorName"]) for r in jobs.silver_operator(spark, source).collect()}
    assert silver == {("A1", "Alpha"), ("B1", "Beta")}
    members = {(r["OperatorKey"], r["OperatorCode"]) for r in jobs.dim_operator(spark, source).collect()}
    assert members == {(-1, "UNKNOWN"), (1, "A1"), (2, "B1")}


def test_restated_incidents_are_joined_once(spark):
    # made-up incidents
    columns = "IncidentId string, Severity string, Injuries int, DwhLoadDate string"
    old = spark.createDataFrame([("A", "LOW", 1, "x"), ("B", None, 2, "x"), ("C", "LOW", 3, "x")], columns)
    new = spark.createDataFrame([("A", "LOW", 1, "y"), ("B", "HIGH", None, "y"), ("D", "LOW", 3, "y")], columns)
    changes = incident_update_changes(old, new)
    assert sorted(map(tuple, changes.collect())) == [("B", "Injuries", "2", None), ("B", "Severity", None, "HIGH")]
    assert plan(changes).split("Initial Plan")[-1].count("Join") == 1


def test_dedupe_limits_rows_per_key_before_the_shuffle(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/incident_reports.parquet")
    text = plan(kept_raw_rows(raw, INCIDENTS))
    assert "WindowGroupLimit" in text


def test_repeated_masters_are_never_broadcast(spark):
    raw, silver = {}, {}
    for spec in (sv.OPERATOR, sv.AIRPORT, sv.AIRCRAFT):
        columns = RAW_COLUMNS[spec.raw]
        rows = [tuple(f"made up {i}" if c == columns[1] else "X" for c in columns) for i in range(3)]
        raw[spec.raw] = spark.createDataFrame(rows, raw_schema(spec.raw))
        silver[spec.name] = sv.build_master(raw[spec.raw], spec, "2026-01-01 00:00:00")
    found = audit.master_value_conflicts(raw, silver)
    assert "Broadcast" not in plan(found)
    assert {(r.DistinctValues, r.Rows, r.KeptValue) for r in found.collect()} == {(3, 3, "made up 0"), (3, 3, "MADE UP 0")}


def test_only_rows_with_repeated_keys_are_compared(spark):
    columns = RAW_COLUMNS["incident_reports"]
    rows = [tuple(key if c == "incident_id" else "made up" for c in columns) for key in ("a", "A ", "b", "c", "c", "c", " ", None)]
    lost = audit.incident_rejects(spark.createDataFrame(rows, raw_schema("incident_reports")))
    assert "ShuffledHashJoin" in plan(lost)
    assert sorted((r.incident_id or "", r.RejectReason, r.KeptIncidentId) for r in lost.collect()) == [
        ("", "blank_key", None), (" ", "blank_key", None), ("a", "duplicate_key", "A"), ("c", "duplicate_key", "C"), ("c", "duplicate_key", "C")]


def test_incidents_are_stored_in_key_order_without_another_sort(spark, sf_small):
    tables = SourceTables(spark, sf_small)
    aircraft = jobs.open_warehouse(spark, sf_small).table("silver", "RefAircraft")
    incidents = sv.build_incidents(tables("incident_reports"), aircraft, "2024-01-01 00:00:00")
    stored = incidents.sortWithinPartitions("IncidentId")
    for df in (incidents, stored):
        df.collect()
    sorts = [plan(df).split("Initial Plan")[0].count("Sort [") for df in (incidents, stored)]
    assert sorts[0] == sorts[1]
