"""Batches of later reports: stable keys, untouched rows, one commit, and single tables replaced alone."""

import pytest

from flightrisk import jobs
from flightrisk.plans import merge
from flightrisk.plans.warehouse import Warehouse, load_platinum, load_silver
from flightrisk.sources.upsert import upsert_by_key
from tests.helpers import raw_frame, write_source

HEADER = ["incident_id", "event_datetime", "event_type", "severity_level", "injuries_count", "created_at"]
FIRST = [["I1", "2020-01-01", "FIRE", "LOW", "1", "1/1/2020 1:00"], ["I2", "2020-01-02", "SMOKE", "HIGH", None, "1/2/2020 1:00"]]
LATER = [["i2 ", "2020-01-03", "BIRD", "LOW", "4", "1/1/2026 1:00"], ["I3", "2020-01-01", "ASH", None, "0", "1/1/2026 1:00"],
         ["I3", "2020-01-01", "ASH", None, "0", "1/1/2026 1:00"], [" ", None, "LOST", None, None, None]]


def source(spark, folder):
    masters = {"ref_operator": "operator_code", "ref_airport": "airport_code", "ref_aircraft": "aircraft_registration"}
    tables = {name: raw_frame(spark, name, [key], [["AA"]]) for name, key in masters.items()}
    return write_source(spark, folder, tables | {
        "incident_reports": raw_frame(spark, "incident_reports", HEADER, FIRST),
        "incident_report_updates": raw_frame(spark, "incident_reports", HEADER, LATER)})


def contents(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_batch_keeps_members_and_changes_nothing_twice(spark, scratch, monkeypatch):
    folder = source(spark, f"{scratch}/source")
    wh = jobs.open_warehouse(spark, folder).branch(f"{scratch}/branch")
    before = contents(wh.star())
    batch = spark.read.parquet(f"{folder}/incident_report_updates.parquet")

    def fail(*given):
        raise OSError("made up for the test")
    with monkeypatch.context() as patch:
        patch.setattr(merge, "grown_category_dimensions", fail)
        with pytest.raises(OSError):
            merge.apply_incident_batch(wh, batch)
    assert contents(wh.star()) == before and wh.table("silver", "IncidentReports").count() == 2

    fact = {r.IncidentId: r for r in merge.apply_incident_batch(wh, batch).collect()}
    types = {r.EventType: r.EventTypeKey for r in wh.table("platinum", "DimEventType").collect()}
    assert types == {"Unknown": -1, "FIRE": 1, "SMOKE": 2, "ASH": 3, "BIRD": 4}
    assert {i: (r.DateKey, r.EventTypeKey, r.SeverityKey, r.InjuriesCount) for i, r in fact.items()} == {
        "I1": (20200101, 1, 2, 1), "I2": (20200103, 4, 2, 4), "I3": (20200101, 3, -1, 0)}
    assert sorted(r.DateKey for r in wh.table("platinum", "DimDate").collect()) == [-1, 20200101, 20200102, 20200103]
    after = contents(wh.star())
    merge.apply_incident_batch(wh, batch)
    assert contents(wh.star()) == after
    assert contents(jobs.open_warehouse(spark, folder).star()) == before


def test_batch_equals_full_load_over_merged_incidents(spark, sf_small, scratch):
    wh = jobs.open_warehouse(spark, sf_small).branch(f"{scratch}/branch")
    merge.apply_incident_batch(wh, jobs._raw(spark, sf_small, "incident_report_updates")["incident_report_updates"])
    full = Warehouse(spark, f"{scratch}/full")
    load_platinum(full, wh.silver())

    def labelled(star):
        fact = star["FactIncidents"]
        for spec in merge.st.CATEGORY_DIMS:
            fact = fact.join(star[spec.name], spec.key).drop(spec.key)
        return fact
    one, other = labelled(wh.star()), labelled(full.star())
    assert one.count() == other.count() and one.exceptAll(other.select(*one.columns)).isEmpty()


def test_one_table_is_replaced_alone(spark, scratch):
    folder = source(spark, f"{scratch}/source")
    wh = Warehouse(spark, jobs.warehouse_root(spark, folder))
    load_silver(wh, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))
    before = wh.state()["silver"]["tables"]
    raw_frame(spark, "ref_airport", ["airport_code"], [["AA"], ["BB"]]).write.mode("overwrite").parquet(f"{folder}/ref_airport.parquet")
    assert jobs.silver_airport(spark, folder).count() == 2
    after = wh.state()["silver"]["tables"]
    assert [name for name in before if before[name] != after[name]] == ["RefAirport"]
    assert wh.table("silver", "RefAirport").count() == 2
    assert jobs.dim_airport(spark, folder).count() == 3 == wh.table("platinum", "DimAirport").count()


def test_repeated_source_keys_are_refused(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "id int, value string")
    with pytest.raises(ValueError):
        upsert_by_key(rows.limit(0), rows, ["id"])
