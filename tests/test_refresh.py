"""Landing source files and the full refresh with run logging."""

import csv
import json
import os

import pytest

from flightrisk.plans.refresh import RunHistory, land_bronze, refresh_warehouse
from flightrisk.plans.warehouse import LayerFailed, Warehouse
from flightrisk.schemas import RAW_COLUMNS
from tests.test_golden import AIRCRAFT, AIRPORTS, INCIDENTS, OPERATORS


def local_path(spark, uri):
    return uri[len("file:"):] if uri.startswith("file:") else uri


def write_files(folder, operators=OPERATORS):
    os.makedirs(folder, exist_ok=True)
    paths = {}
    for table, (header, rows) in (("ref_operator", operators), ("ref_airport", AIRPORTS),
                                  ("ref_aircraft", AIRCRAFT)):
        items = [{k: v for k, v in zip(header, r) if v is not None} for r in rows]
        if table == "ref_operator":
            for item in items:
                if item.get("fleet_size") == "52.0":
                    item["fleet_size"] = 52.0
        path = f"{folder}/{table}.json"
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(items, fh, indent=1)
        paths[table] = path
    header, rows = INCIDENTS
    cols = RAW_COLUMNS["incident_reports"]
    path = f"{folder}/incident_reports.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(cols)
        for r in rows:
            rec = dict(zip(header, r))
            # a narrative with quotes, commas and a line break, made up for the test
            rec["narrative"] = 'Crew said "CHECK", then\nlanded'
            w.writerow([rec.get(c, "") for c in cols])
    paths["incident_reports"] = path
    return paths


def test_land_bronze_keeps_text_and_replaces(spark, scratch):
    paths = write_files(local_path(spark, f"{scratch}/files"))
    wh = Warehouse(spark, f"{scratch}/wh")
    counts = land_bronze(wh, paths)
    assert counts == {"ref_operator": 4, "ref_airport": 1, "ref_aircraft": 2, "incident_reports": 7}
    assert land_bronze(wh, paths) == counts
    op = {r["operator_code"]: r for r in wh.table("bronze", "ref_operator").collect()}
    assert op["AA"]["fleet_size"] == "52.0" and op["BB "]["fleet_size"] is None
    inc = wh.table("bronze", "incident_reports").collect()
    assert {r["narrative"] for r in inc} == {'Crew said "CHECK", then\nlanded'}
    assert {r["incident_id"] for r in inc} >= {" i1", "  "}


def test_refresh_logs_and_stops_at_first_failed_layer(spark, scratch):
    folder = local_path(spark, f"{scratch}/files")
    paths = write_files(folder)
    wh = Warehouse(spark, f"{scratch}/wh")
    out = {(r[0], r[1]): r[2] for r in refresh_warehouse(wh, paths).collect()}
    assert len(out) == 20 and out[("platinum", "FactIncidents")] == 5
    good_silver = wh.current_version("silver")

    with open(paths["ref_operator"], "w") as fh:
        fh.write('[{"operator_code": "AA", ')  # a truncated file, made up for the test
    with pytest.raises(LayerFailed):
        refresh_warehouse(wh, paths)
    assert wh.current_version("silver") == good_silver

    history = RunHistory(wh)
    runs = {r["RunId"]: r for r in history.run_log().collect()}
    assert [runs[k]["RunStatus"] for k in sorted(runs)] == ["Succeeded", "Failed"]
    assert runs[2]["ErrorMessage"] and len(runs[2]["ErrorMessage"]) <= 4000
    steps = sorted((r["RunId"], r["StepName"], r["StepStatus"]) for r in history.step_log().collect())
    assert steps == [(1, "Bronze", "Succeeded"), (1, "Platinum", "Succeeded"),
                     (1, "Silver", "Succeeded"), (2, "Bronze", "Failed")]
    assert history.table_count_log().count() == 20
