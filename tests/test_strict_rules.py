"""Edge cases of cleaning, history and totals, with results written by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

from flightrisk.functions import cleaning as cl
from flightrisk.plans import analytics, history
from flightrisk.sources.files import scan_csv, scan_json_array
from flightrisk.schemas import raw_schema


def test_a_final_line_break_is_not_part_of_a_number_or_date(spark):
    df = spark.createDataFrame([("5", "5.0", "2024-03-05"), ("5\n", "5.0\n", "2024-03-05\n")], "i string, n string, d string")
    got = [tuple(r) for r in df.select(cl.int_strict("i"), cl.num_to_int("n"), cl.coordinate("n"), cl.event_date("d")).collect()]
    assert got == [(5, 5, Decimal("5.000000"), dt.date(2024, 3, 5)), (None, None, None, None)]


def test_mean_duration_is_not_rounded(spark):
    steps = spark.createDataFrame(
        [("silver", "Succeeded", dt.datetime(2024, 1, 2), Decimal(n)) for n in (1, 1, 2)],
        "StepName string, StepStatus string, StartTime timestamp_ntz, DurationSeconds decimal(18,2)")
    assert history.layer_duration_stats(steps).first()["AvgSeconds"] == 4 / 3


def test_an_empty_run_log_has_no_stalled_runs(spark):
    runs = spark.createDataFrame([], "RunId long, RunStatus string, StartTime timestamp_ntz")
    steps = spark.createDataFrame([], "StepLogId long, RunId long, StepName string, StepStatus string, "
                                      "StartTime timestamp_ntz, DurationSeconds decimal(18,2)")
    assert history.stalled_runs(runs, steps).collect() == []


def test_casualty_totals_exceed_the_int_range(spark):
    df = spark.createDataFrame([(2 ** 31 - 1, 1), (None, 2)], "InjuriesCount int, FatalitiesCount int")
    assert [r[0] for r in df.select(analytics._casualties()).collect()] == [2 ** 31, 2]


def test_landing_reads_line_files_in_parallel_with_the_same_rows(spark, scratch):
    names = raw_schema("ref_operator").fieldNames()
    source = spark.createDataFrame([tuple(f"{n}{i}" for n in names) for i in range(20)], raw_schema("ref_operator"))
    source.write.json(f"{scratch}/json")
    source.write.option("header", True).csv(f"{scratch}/csv")
    for scan, path in ((scan_json_array, "json"), (scan_csv, "csv")):
        assert sorted(scan(spark, f"{scratch}/{path}", "ref_operator", multi_line=False).collect()) == sorted(source.collect())


def test_landing_reads_bare_numbers_as_written_and_once(spark, scratch):
    rows = ",\n".join(f'{{"operator_code": "A{i}", "fleet_size": {i}.50, "founded_year": 1e3}}' for i in range(3000))
    spark.createDataFrame([(f"[{rows}]",)], "value string").coalesce(1).write.text(f"{scratch}/json")
    files = next(s for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics() if s.getScheme() == "file")
    before = files.getBytesRead()
    got = scan_json_array(spark, f"{scratch}/json", "ref_operator").select("operator_code", "fleet_size", "founded_year").collect()
    assert [tuple(r) for r in got] == [(f"A{i}", f"{i}.50", "1e3") for i in range(3000)]
    assert files.getBytesRead() - before < 3 * len(rows)
