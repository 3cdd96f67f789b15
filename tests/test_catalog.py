"""Airframe history, column catalog, layer versions, retention, count drift and published views, on hand-written rows."""

import datetime as dt
from decimal import Decimal

import pytest

from flightrisk import jobs
from flightrisk.plans import history, retention, views
from flightrisk.plans.airframes import aircraft_history
from flightrisk.plans.catalog import warehouse_catalog
from flightrisk.plans.refresh import RunHistory, refresh_warehouse
from flightrisk.plans.warehouse import LayerFailed, Warehouse, load_platinum
from tests.helpers import raw_frame
from tests.test_refresh import local_path, write_files


def day(number, hour=0):
    return dt.datetime(2024, 1, number, hour)


def test_aircraft_history(spark):
    header = ["aircraft_registration", "operator_code", "engine_count", "created_at"]
    rows = [["n1", "AA", "2", "1/5/2024 0:00"], ["N1 ", "aa", "2", "1/7/2024 0:00"], ["N1", "BB", "2", "1/9/2024 0:00"],
            ["N1", "BB", "2", "1/9/2024 0:00"], [" N1", "ZZ", "2", "1/9/2024 0:00"], ["N1", None, None, "unknown"],
            ["N1", "AA", "2", "1/20/2024 0:00"], ["N2", None, None, None], ["  ", "AA", None, "1/1/2024 0:00"]]
    found = {(r.AircraftRegistration, r.ValidFrom): (r.OperatorCode, r.EngineCount, r.ValidTo, r.IsCurrent)
             for r in aircraft_history(raw_frame(spark, "ref_aircraft", header, rows)).collect()}
    assert found == {
        ("N1", None): (None, None, day(5), False), ("N1", day(5)): ("AA", 2, day(9), False),
        ("N1", day(9)): ("BB", 2, day(20), False), ("N1", day(20)): ("AA", 2, None, True), ("N2", None): (None, None, None, True)}


def test_aircraft_history_covers_the_silver_table(spark, sf_small):
    periods, silver = jobs.aircraft_history(spark, sf_small), jobs.silver_aircraft(spark, sf_small)
    current = periods.where("IsCurrent").select("AircraftRegistration")
    assert current.count() == silver.count() and current.exceptAll(silver.select("AircraftRegistration")).isEmpty()


def test_warehouse_catalog(spark):
    rows = [("b", 10, Decimal("0"), dt.date(2024, 1, 2), True, None), ("B ", 9, Decimal("-1.5"), None, False, None),
            ("é" * 50, 9, None, None, None, None), ("", None, None, None, None, None), ("", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "Name string, Seats int, At decimal(12,8), Day date, Active boolean, DwhLoadDate string").withColumn(
        "Nothing", views.F.lit(None).cast("string"))
    assert {tuple(r)[1:] for r in warehouse_catalog({"silver.Made": df}).collect()} == {
        ("Name", 1, "string", 5, 0, 4, "", "é" * 50, 50), ("Seats", 2, "int", 5, 2, 2, "9", "10", None),
        ("At", 3, "decimal(12,8)", 5, 3, 2, "-1.50000000", "0.00000000", None),
        ("Day", 4, "date", 5, 4, 1, "2024-01-02", "2024-01-02", None), ("Active", 5, "boolean", 5, 3, 2, "false", "true", None),
        ("Nothing", 6, "string", 5, 5, 0, None, None, None)}


@pytest.fixture
def log(spark):
    steps = spark.createDataFrame(
        [(1, 1, "silver", "Succeeded", day(1)), (2, 2, "silver", "Failed", day(2)), (3, 3, "silver", "Succeeded", day(3)),
         (4, 4, "silver", "Running", day(4)), (5, 5, "silver", "Succeeded", day(5)), (6, 5, "platinum", "Succeeded", day(5, 1)),
         (7, 6, "silver", "Running", day(6))],
        "StepLogId long, RunId long, StepName string, StepStatus string, StartTime timestamp_ntz")
    counts = spark.createDataFrame(
        [(1, 1, "s.A", 9, day(1)), (2, 1, "s.A", 10, day(1)), (3, 3, "s.a", 1, day(3))],
        "CountLogId long, StepLogId long, TableName string, RowCountValue long, LoggedAt timestamp_ntz")
    # step 5 committed a version that was cleared by hand; step 99 isn't logged
    files = spark.createDataFrame(
        [(10, 1, "s.A", "f1", 4, 40), (11, 1, "s.A", "f2", 6, 60), (12, 2, "s.A", "f1", None, 0), (13, 3, "s.A", "f1", 7, 70),
         (14, 4, "s.A", "f1", 1, 1), (15, 6, "p.D", "f1", 2, 2), (16, 7, "s.A", "f1", None, 3), (17, 99, "s.A", "f1", 5, 5)],
        "FileId long, StepLogId long, TableName string, FileName string, RecordCount long, SizeBytes long")
    return steps, counts, files


def test_layer_versions(log):
    found = {r.StepLogId: (r.VersionStatus, r.IsCurrent, r.FileCount, r.RowCount, r.UnreadableFiles, r.SizeBytes, r.LoggedRowCount)
             for r in retention.layer_versions(*log).collect()}
    assert found == {
        1: ("Committed", False, 2, 10, 0, 100, 10), 2: ("Abandoned", False, 1, 0, 1, 0, None), 3: ("Committed", True, 1, 7, 0, 70, None),
        4: ("Abandoned", False, 1, 1, 0, 1, None), 6: ("Committed", True, 1, 2, 0, 2, None), 7: ("Open", False, 1, 0, 1, 3, None),
        99: ("Abandoned", False, 1, 5, 0, 5, None)}


def test_expired_files(log):
    steps, _, files = log
    gone = {r.FileId: r.Reason for r in retention.expired_files(steps, files).collect()}
    assert gone == {10: "superseded", 11: "superseded", 12: "abandoned", 14: "abandoned", 17: "abandoned"}
    assert retention.expired_files(steps, files.where(~files.FileId.isin(list(gone)))).isEmpty()
    assert {r.FileId for r in retention.expired_files(steps, files, keep=2).collect()} == {12, 14, 17}
    with pytest.raises(ValueError):
        retention.expired_files(steps, files, keep=0)


def test_refreshes_log_expire_and_renew_views(spark, scratch):
    paths = write_files(local_path(spark, f"{scratch}/files"))
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(LayerFailed):
        refresh_warehouse(wh, paths | {"incident_reports": f"{scratch}/missing.csv"})
    refresh_warehouse(wh, paths)
    views.publish_views(wh, "shown")
    totals = lambda: {tuple(r)[2:] for r in views.view_totals(spark, "shown").collect()}
    assert len(totals()) == 1 and {total[0] for total in totals()} == {5}
    detail = spark.sql("SELECT * FROM shown.VW_IncidentDetail")
    plain = views.reports.incident_detail(wh.star())
    assert detail.columns == plain.columns and detail.exceptAll(plain).isEmpty() and detail.count() == 5

    refresh_warehouse(wh, paths)
    load_platinum(wh, wh.silver() | {"IncidentReports": wh.table("silver", "IncidentReports").limit(3)})
    assert {total[0] for total in totals()} == {3}

    log = RunHistory(wh)
    listed = history.snapshots_by_run(log.run_log(), log.step_log(), log.table_count_log()).collect()
    assert {(r.RunStatus, r.StepName, r.StepStatus, r.TableName, r.RowCountValue) for r in listed if r.RunId == 1} == {
        ("Failed", "Bronze", "Failed", None, None)}
    assert {r.StepName: sum(x.StepName == r.StepName for x in listed if x.RunId == 2) for r in listed if r.RunId == 2} == {
        "Bronze": 4, "Silver": 4, "Platinum": 12}
    assert history.recent_runs(log.run_log()).first().RunId == 3 and log.run_log().where("ErrorMessage is not null").count() == 1

    gone = retention.expire(wh)
    assert {r.Reason for r in gone.collect()} == {"superseded", "abandoned"}
    assert retention.expire(wh).isEmpty()
    assert wh.table("bronze", "incident_reports").count() == 7 and len(wh.star()) == 12 and {total[0] for total in totals()} == {3}


def test_row_count_drift_across_months(spark):
    rows = [(1, 1, "t", 100, day(1)), (2, 1, "t", 105, day(1)), (3, 2, "t", 120, dt.datetime(2024, 4, 1)), (4, 2, "t", 0, dt.datetime(2024, 4, 2)),
            (5, 9, "t", 5, dt.datetime(2024, 5, 2)), (6, 1, "u", 7, day(3))]
    counts = spark.createDataFrame(rows, "CountLogId long, StepLogId long, TableName string, RowCountValue long, LoggedAt timestamp_ntz")
    steps = spark.createDataFrame([(1, 11), (2, 12)], "StepLogId long, RunId long")
    assert {(r.CountLogId, r.RunId, r.PreviousRowCount, r.ChangeRatio) for r in history.row_count_drift(counts, steps).collect()} == {
        (3, 12, 105, Decimal("0.1429")), (4, 12, 120, Decimal("-1")), (5, None, 0, None)}
