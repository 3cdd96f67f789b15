"""A hand-checked warehouse: four small raw tables and the expected star and views.

The rows are made up for the test; they exercise repeated keys with leading
spaces, blank keys, the aircraft master override, invalid dates and counts.
"""

import datetime as dt
from decimal import Decimal

import pytest

from flightrisk.plans import quality, reports
from flightrisk.plans.warehouse import Warehouse, load_platinum, load_silver
from tests.helpers import raw_frame

OPERATORS = (["operator_code", "operator_name", "founded_year", "fleet_size", "is_active"], [
    ["AA", "Alpha Air", "1999", "52.0", "1"],
    [" aa", "Duplicate", "2000", "1", "0"],
    ["BB ", "Beta Cargo", "Unknown", None, "no"],
    ["", "No Key", "2001", "3", "Y"],
])
AIRPORTS = (["airport_code", "airport_name", "region", "latitude", "elevation_ft"], [
    ["KAAA", "Low Field", "na", "12.3456785", "-3.7"],
])
AIRCRAFT = (["aircraft_registration", "operator_code", "engine_count"], [
    ["N1", "aa", "200"],
    ["N2", "", "300"],
])
INCIDENTS = (["incident_id", "event_datetime", "airport_code", "operator_code",
              "aircraft_registration", "severity_level", "injuries_count", "fatalities_count"], [
    ["I1", "2024-01-07 10:00:00", "kaaa", "BB", "n1", "low", "2", "0"],
    [" i1", "2024-01-08", "KAAA", "BB", "N2", "HIGH", "9", "9"],
    ["I2", "3/5/2024 7:30", "KAAA", "AA", "N1", "Critical", "0", "1"],
    ["I3", "2024-06-01", "KAAA", "aa", "N9", "", "N/A", ""],
    ["I4", "2024-02-30", "ZZZZ", "bb", "N2", "HIGH", "-1", "0"],
    ["I5", "2024-06-01", "", "ZZ", "", "severe", "2.0", "0"],
    ["  ", "2024-06-02", "KAAA", "AA", "N1", "LOW", "1", "0"],
])


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    from flightrisk.session import shared_dir
    import uuid
    raw = {
        "ref_operator": raw_frame(spark, "ref_operator", *OPERATORS),
        "ref_airport": raw_frame(spark, "ref_airport", *AIRPORTS),
        "ref_aircraft": raw_frame(spark, "ref_aircraft", *AIRCRAFT),
        "incident_reports": raw_frame(spark, "incident_reports", *INCIDENTS),
    }
    wh = Warehouse(spark, f"{shared_dir(spark)}/tests/golden-{uuid.uuid4().hex[:8]}")
    silver_counts = load_silver(wh, raw.__getitem__, "2026-01-02 03:04:05.678")
    star_counts = load_platinum(wh, wh.silver(), check=quality.star_violations)
    return raw, wh, silver_counts, star_counts


def test_silver_counts(golden):
    _, wh, silver_counts, _ = golden
    assert silver_counts == {"RefOperator": 2, "RefAirport": 1, "RefAircraft": 2,
                             "IncidentReports": 5}
    op = {r["OperatorCode"]: r for r in wh.table("silver", "RefOperator").collect()}
    assert op["AA"]["OperatorName"] == "Alpha Air" and op["AA"]["FleetSize"] == 52
    assert op["BB"]["FoundedYear"] is None and op["BB"]["IsActive"] is False
    assert op["AA"]["DwhLoadDate"] == dt.datetime(2026, 1, 2, 3, 4, 5)
    ap = wh.table("silver", "RefAirport").first()
    assert (ap["Region"], ap["Latitude"], ap["ElevationFt"]) == (
        "NORTH AMERICA", Decimal("12.345679"), -3)
    ac = {r["AircraftRegistration"]: r["EngineCount"] for r in wh.table("silver", "RefAircraft").collect()}
    assert ac == {"N1": 200, "N2": None}


def test_master_override(golden):
    _, wh, _, _ = golden
    inc = {r["IncidentId"]: r for r in wh.table("silver", "IncidentReports").collect()}
    assert inc["I1"]["OperatorCode"] == "AA"
    assert inc["I1"]["SeverityLevel"] == "LOW"
    assert inc["I3"]["OperatorCode"] == "AA"
    assert inc["I4"]["OperatorCode"] == "BB" and inc["I4"]["EventDate"] is None


def test_dimensions(golden):
    _, wh, _, star_counts = golden
    star = wh.star()
    assert sorted(r["DateKey"] for r in star["DimDate"].collect()) == [
        -1, 20240107, 20240305, 20240601]
    sev = sorted((r["SeverityKey"], r["SeverityLevel"]) for r in star["DimSeverity"].collect())
    assert sev == [(-1, "Unknown"), (1, "CRITICAL"), (2, "HIGH"), (3, "LOW"), (4, "SEVERE")]
    assert star_counts["FactIncidents"] == 5
    from flightrisk.plans.star import DIM_KEYS
    for name, (key, _) in DIM_KEYS.items():
        assert star[name].where(f"{key} = -1").count() == 1


def test_operator_safety(golden):
    _, wh, _, _ = golden
    rows = sorted(tuple(r) for r in reports.operator_safety(wh.star()).collect())
    assert rows[0][:4] == (1900, 2, "BB", "Beta Cargo")
    assert rows[0][8:] == (1, -1, 0, -1, 0, 0, 0, 0, 0, 1, 0, 0, Decimal("0.0000"), Decimal("0.0000"))
    by_key = {(r[0], r[1]): r for r in rows}
    aa = by_key[(2024, 1)]
    assert aa[2:4] == ("AA", "Alpha Air")
    assert aa[8:] == (3, 2, 1, 3, 1, 1, 2, 1, 0, 0, 1, 1, Decimal("0.3333"), Decimal("0.6667"))
    unknown = by_key[(2024, -1)]
    assert unknown[2:4] == ("UNKNOWN", None)
    assert unknown[8:] == (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, Decimal("0.0000"), Decimal("0.0000"))
    assert len(rows) == 3


def test_incident_detail(golden):
    _, wh, _, _ = golden
    detail = reports.incident_detail(wh.star())
    rows = {r.IncidentId: r for r in detail.collect()}
    assert len(detail.columns) == 66 and sorted(rows) == ["I1", "I2", "I3", "I4", "I5"]
    one, unknown = rows["I1"], rows["I3"]
    assert (one.IncidentYear, one.IncidentMonth, one.AirportCode, one.OperatorCode, one.OperatorName,
            one.SeverityLevel, one.InjuriesCount) == (2024, 1, "KAAA", "AA", "Alpha Air", "LOW", 2)
    assert (unknown.AircraftRegistration, unknown.OperatorCode, unknown.InjuriesCount,
            unknown.FatalitiesCount) == ("UNKNOWN", "AA", None, None)


def test_bronze_quality_report(golden):
    raw, _, _, _ = golden
    report = {(r["TableName"], r["CheckName"]): r["IssueCount"]
              for r in quality.bronze_quality_report(raw).collect()}
    assert len(report) == 19
    nonzero = {k: v for k, v in report.items() if v and k[1] != "ROW_COUNT"}
    assert nonzero == {
        ("bronze.ref_operator", "operator_code_null_or_blank"): 1,
        ("bronze.incident_reports", "incident_id_null_or_blank"): 1,
        ("bronze.ref_aircraft", "max_seating_capacity_null_or_blank"): 2,
        ("bronze.incident_reports", "invalid_event_datetime_format"): 1,
        ("bronze.incident_reports", "invalid_injuries_count_format"): 2,
    }
