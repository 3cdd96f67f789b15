"""Quality reports and constraint checks fire on damaged tables."""

import pytest
from pyspark.sql import functions as F

from flightrisk import jobs
from flightrisk.plans import quality
from flightrisk.plans.warehouse import LayerFailed, Warehouse, load_platinum, load_silver
from flightrisk.sources.tables import SourceTables


@pytest.fixture(scope="module")
def built(spark, sf_small):
    wh = jobs.open_warehouse(spark, sf_small)
    return wh.silver(), wh.star(), jobs._logs(spark, sf_small)


def test_healthy_star_has_no_violations(built):
    silver, star, logs = built
    assert quality.check_unique_keys(silver, star, logs).count() == 0
    assert quality.check_foreign_keys(star, logs).count() == 0
    assert quality.check_column_rules(silver, star, logs).count() == 0
    assert quality.platinum_quality_report(star).count() == 0


def test_platinum_report_lists_each_repeated_and_null_key_once(built):
    _, star, _ = built
    damaged = dict(star)
    sev = star["DimSeverity"]
    damaged["DimSeverity"] = sev.unionByName(sev.where("SeverityKey = 1")).unionByName(
        sev.where("SeverityKey = 2").withColumn("SeverityKey", F.lit(None).cast("int")))
    dd = star["DimDate"]
    damaged["DimDate"] = dd.unionByName(dd.where("DateKey = -1")).unionByName(dd.where("DateKey = -1"))
    rows = {(r["TableName"], r["KeyValue"]): r["IssueCount"]
            for r in quality.platinum_quality_report(damaged).collect()}
    assert rows == {("DimSeverity", "1"): 2, ("DimSeverity", None): 1, ("DimDate", "-1"): 3}


def test_unique_keys_fold_case_and_trailing_spaces(built):
    silver, star, logs = built
    damaged = dict(silver)
    op = silver["RefOperator"]
    first = op.orderBy("OperatorCode").limit(1)
    damaged["RefOperator"] = op.unionByName(
        first.withColumn("OperatorCode", F.concat(F.lower("OperatorCode"), F.lit("  "))))
    code = first.first()["OperatorCode"]
    rows = quality.check_unique_keys(damaged, star, logs).collect()
    assert [(r["TableName"], r["ColumnName"], r["KeyValue"], r["IssueCount"]) for r in rows] == [
        ("RefOperator", "OperatorCode", code.upper(), 2)]


def test_foreign_keys_report_missing_parents(built):
    _, star, logs = built
    damaged = dict(star)
    damaged["DimWeatherCondition"] = star["DimWeatherCondition"].where("WeatherConditionKey <> 1")
    broken_logs = dict(logs)
    broken_logs["run_log"] = logs["run_log"].where("RunId <> 1")
    rows = {(r["ChildTable"], r["ChildColumn"], r["KeyValue"]): r["IssueCount"]
            for r in quality.check_foreign_keys(damaged, broken_logs).collect()}
    fact_rows = star["FactIncidents"].where("WeatherConditionKey = 1").count()
    steps_of_run1 = logs["step_log"].where("RunId = 1").count()
    expected = {}
    if fact_rows:
        expected[("FactIncidents", "WeatherConditionKey", "1")] = fact_rows
    if steps_of_run1:
        expected[("step_log", "RunId", "1")] = steps_of_run1
    assert rows == expected and expected


def test_column_rules(built):
    silver, star, logs = built
    damaged = dict(star)
    damaged["DimOperator"] = star["DimOperator"].withColumn(
        "OperatorName", F.when(F.col("OperatorKey") == 1, F.lit(None))
        .when(F.col("OperatorKey") == 2, F.lit("x" * 201)).otherwise(F.col("OperatorName")))
    bad_logs = dict(logs)
    bad_logs["run_log"] = logs["run_log"].withColumn(
        "RunStatus", F.when(F.col("RunId") == 1, F.lit("Done")).otherwise(F.col("RunStatus")))
    rows = {(r["TableName"], r["ColumnName"], r["RuleName"]): r["IssueCount"]
            for r in quality.check_column_rules(silver, damaged, bad_logs).collect()}
    assert rows == {("DimOperator", "OperatorName", "not_null"): 1,
                    ("DimOperator", "OperatorName", "max_length"): 1,
                    ("run_log", "RunStatus", "allowed_values"): 1}


def test_failed_platinum_keeps_previous_star(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    load_silver(wh, SourceTables(spark, sf_small))
    load_platinum(wh, wh.silver())
    before = wh.current_version("platinum")
    with pytest.raises(LayerFailed):
        load_platinum(wh, wh.silver(), check=lambda silver, star: ["injected violation"])
    assert wh.current_version("platinum") == before
    assert wh.table("platinum", "FactIncidents").count() == wh.table("silver", "IncidentReports").count()


def test_silver_quality_report_flags_untrimmed_and_negative(built):
    silver, _, _ = built
    damaged = dict(silver)
    damaged["RefOperator"] = silver["RefOperator"].withColumn(
        "OperatorName", F.concat(F.lit(" "), F.col("OperatorName")))
    report = quality.silver_quality_report(damaged)
    untrimmed = report.where("CheckName = 'untrimmed_text' AND TableName = 'RefOperator'").count()
    named = silver["RefOperator"].where("OperatorName IS NOT NULL").count()
    assert untrimmed == named
    neg = report.where("CheckName = 'negative_or_null' AND ColumnName = 'FoundedYear'").count()
    assert neg == silver["RefOperator"].where("FoundedYear IS NULL OR FoundedYear < 0").count()
