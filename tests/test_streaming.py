"""Stream jobs end where the batch jobs do, across a stop and restart."""

import pytest
from pyspark.sql import functions as F

from flightrisk import jobs, storage
from flightrisk.plans import reports
from flightrisk.plans import silver as sv
from flightrisk.schemas import RAW_COLUMNS, raw_schema
from flightrisk.streaming.incidents import IncidentStream, changed_incidents, silver_candidates
from flightrisk.streaming.runs import RunMonitor
from flightrisk.plans.history import run_step_rollup


def split_files(df, folder, parts, start=0):
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/c{start + i:05d}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incident_stream_survives_restart(spark, sf_small, scratch):
    cols = RAW_COLUMNS["incident_reports"]
    reports_raw = spark.read.parquet(f"{sf_small}/incident_reports.parquet").select(*cols)
    updates_raw = spark.read.parquet(f"{sf_small}/incident_report_updates.parquet").select(*cols)
    wh = jobs.open_warehouse(spark, sf_small)
    aircraft, operators = wh.table("silver", "RefAircraft"), wh.table("platinum", "DimOperator")
    src = f"{scratch}/input"
    split_files(reports_raw, src, 3)
    IncidentStream(spark, f"{scratch}/state", aircraft, operators).run(f"{src}/c*")
    split_files(updates_raw, src, 2, start=3)
    stream = IncidentStream(spark, f"{scratch}/state", aircraft, operators)
    stream.run(f"{src}/c*")
    stream.run(f"{src}/c*")

    union = reports_raw.unionByName(updates_raw)
    expected = sv.build_incidents(union, aircraft, "2026-01-01 00:00:00").drop("DwhLoadDate")
    assert same(stream.silver_incidents().drop("DwhLoadDate"), expected)

    expected_daily = expected.where("EventDate IS NOT NULL").groupBy("EventDate").agg(
        F.count(F.lit(1)).alias("IncidentCount"),
        F.count_if(F.coalesce("FatalitiesCount", F.lit(0)) > 0).alias("FatalIncidentCount"))
    assert same(stream.daily_incident_counts(), expected_daily)


def made_up_report(number, created, **other):
    """A raw report invented for the tests."""
    return {"incident_id": f"IR2024-{number:08d}", "created_at": created, "event_datetime": "2024-03-05",
            "severity_level": "LOW", "injuries_count": "0", "fatalities_count": "0"} | other


def raw_batch(spark, *rows):
    columns = RAW_COLUMNS["incident_reports"]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], raw_schema("incident_reports"))


def test_batches_are_merged_once_and_older_rows_lose(spark, sf_small, scratch):
    wh = jobs.open_warehouse(spark, sf_small)
    inputs = wh.table("silver", "RefAircraft"), wh.table("platinum", "DimOperator")
    stream = IncidentStream(spark, scratch, *inputs, buckets=3)
    first = raw_batch(spark, made_up_report(1, "2024-03-06 10:00:00"), made_up_report(2, "2024-03-06 10:00:00"),
                      made_up_report(3, None), {"incident_id": "  "}, {"incident_id": None})
    later = raw_batch(spark, made_up_report(1, "2024-03-07 10:00:00", event_datetime="2024-03-04", fatalities_count="2"),
                      made_up_report(2, "2024-03-05 10:00:00", severity_level="HIGH"),
                      made_up_report(3, None, severity_level="HIGH"), made_up_report(4, "N/A"))
    stream.sink(first, 0)
    stream.sink(later, 1)
    IncidentStream(spark, scratch, *inputs).sink(later, 1)  # replayed after a restart

    stored = {r.IncidentId[-1]: r for r in stream.silver_incidents().collect()}
    assert stream.silver_incidents().count() == 4
    assert {k: (r.SeverityLevel, r.FatalitiesCount) for k, r in stored.items()} == {
        "1": ("LOW", 2), "2": ("LOW", 0), "3": ("HIGH", 0), "4": ("LOW", 0)}
    assert {(str(r.EventDate), r.IncidentCount, r.FatalIncidentCount) for r in stream.daily_incident_counts().collect()} == {
        ("2024-03-04", 1, 1), ("2024-03-05", 3, 0)}
    stream.sink(raw_batch(spark), 2)
    assert stream.silver_incidents().count() == 4


def test_stored_incidents_are_written_again_only_to_merge_folders(spark, sf_small, scratch):
    wh = jobs.open_warehouse(spark, sf_small)
    stream = IncidentStream(spark, scratch, wh.table("silver", "RefAircraft"), wh.table("platinum", "DimOperator"), buckets=3)

    def stored_rows():
        folders = storage.list_dirs(spark, f"{scratch}/incidents")
        return sorted(spark.read.parquet(f"{scratch}/incidents/{name}").count() for name in folders)

    stream.sink(raw_batch(spark, *[made_up_report(i, "2024-03-06 10:00:00") for i in range(20)]), 0)
    for day in (1, 2):
        stream.sink(raw_batch(spark, made_up_report(day, f"2024-03-0{day + 6} 10:00:00", fatalities_count="1")), day)
    assert stored_rows() == [1, 1, 20]
    stream.sink(raw_batch(spark, made_up_report(1, "2024-03-09 10:00:00"), made_up_report(20, None)), 3)
    stream.sink(raw_batch(spark, made_up_report(2, "2024-03-01 10:00:00")), 4)
    assert stored_rows() == [1, 2, 20]
    assert {r.IncidentId[-2:]: r.FatalitiesCount for r in stream.silver_incidents().collect()} == {
        f"{i:02d}": int(i == 2) for i in range(21)}
    assert [(r.IncidentCount, r.FatalIncidentCount) for r in stream.daily_incident_counts().collect()] == [(21, 1)]


def test_a_batch_without_a_commit_is_not_seen(spark, sf_small, scratch, monkeypatch):
    wh = jobs.open_warehouse(spark, sf_small)
    stream = IncidentStream(spark, scratch, wh.table("silver", "RefAircraft"), wh.table("platinum", "DimOperator"))
    stream.sink(raw_batch(spark), 0)
    assert stream.silver_incidents().count() == 0 and stream.daily_incident_counts().count() == 0
    batch = raw_batch(spark, made_up_report(1, "2024-03-06 10:00:00"))

    def lost(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_whole", lost)
        with pytest.raises(OSError):
            stream.sink(batch, 1)
    assert stream.silver_incidents().count() == 0
    stream.sink(batch, 1)
    assert [r.IncidentCount for r in stream.daily_incident_counts().collect()] == [1]


def test_merge_stays_in_the_jvm(spark, sf_small):
    aircraft = jobs.open_warehouse(spark, sf_small).table("silver", "RefAircraft")
    candidates = silver_candidates(raw_batch(spark, made_up_report(1, None)), aircraft, "2026-01-01 00:00:00")
    plan = changed_incidents(candidates, candidates)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "InArrow" not in plan


def test_operator_safety_stream_equals_batch_view(spark, sf_small, scratch):
    cols = RAW_COLUMNS["incident_reports"]
    raw = spark.read.parquet(f"{sf_small}/incident_reports.parquet").select(*cols)
    wh = jobs.open_warehouse(spark, sf_small)
    src = f"{scratch}/input"
    split_files(raw, src, 4)
    stream = IncidentStream(spark, f"{scratch}/state", wh.table("silver", "RefAircraft"),
                            wh.table("platinum", "DimOperator"))
    stream.run(f"{src}/c*", max_files_per_trigger=2)
    assert same(stream.operator_safety(), reports.operator_safety(wh.star()))


def test_run_monitor_equals_rollup(spark, sf_small, scratch):
    steps = spark.read.parquet(f"{sf_small}/step_log.parquet")
    counts = spark.read.parquet(f"{sf_small}/step_table_count_log.parquet")
    runs = spark.read.parquet(f"{sf_small}/run_log.parquet")
    split_files(counts, f"{scratch}/counts", 2)
    split_files(steps, f"{scratch}/steps", 2)
    monitor = RunMonitor(spark, f"{scratch}/state")
    monitor.run(f"{scratch}/steps/c*", steps.schema, f"{scratch}/counts/c*", counts.schema)
    assert same(monitor.monitor(runs), run_step_rollup(runs, steps, counts))
