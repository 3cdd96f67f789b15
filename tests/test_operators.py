"""Generic operators: gapless numbering, rejects, upsert, size-checked lookups."""

from pyspark.sql import functions as F

from flightrisk import jobs
from flightrisk.operators.dedupe import keep_one_per_key
from flightrisk.operators.joins import lookup
from flightrisk.operators.keys import number_in_order
from flightrisk.plans import audit
from flightrisk.sources.upsert import upsert_by_key
from tests.helpers import raw_frame


def test_number_in_order_is_gapless_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select(F.format_string("k%07d", (F.col("id") * 7919) % 5000).alias("code"))
    out = number_in_order(df.repartition(17), "code", "Key")
    rows = sorted((r["Key"], r["code"]) for r in out.collect())
    assert [k for k, _ in rows] == list(range(1, 5001))
    assert [c for _, c in rows] == sorted(c for _, c in rows)


def test_keep_one_per_key_prefers_folded_key_then_time_then_values(spark):
    # made-up rows: one key in four spellings
    raw = raw_frame(spark, "ref_operator", ["operator_code", "operator_name", "created_at"], [
        [" ab", "leading space", "1/1/2026 9:00"],
        ["AB", "older", "1/1/2025 9:00"],
        ["ab ", "newer", "1/2/2025 9:00"],
        ["Ab", "unreadable time", "junk"],
        ["  ", "blank", "1/1/2026 9:00"],
    ])
    kept = keep_one_per_key(raw, "operator_code", "created_at", ["M/d/yyyy H:mm"]).collect()
    assert [(r["_key"], r["operator_name"]) for r in kept] == [("AB", "newer")]


def test_rejects_and_winners_partition_the_raw_rows(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/incident_reports.parquet")
    rejects = audit.incident_rejects(raw)
    kept = keep_one_per_key(raw, "incident_id", "created_at", ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss"])
    assert rejects.count() + kept.count() == raw.count()
    cols = raw.columns
    both = rejects.select(*cols).unionByName(kept.select(*cols))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0


def test_upsert_is_idempotent(spark, sf_small):
    target = jobs.silver_incidents(spark, sf_small)
    source = jobs.cleaned_updates(spark, sf_small, "2026-02-01 00:00:00")
    once = upsert_by_key(target, source, ["IncidentId"])
    twice = upsert_by_key(once, source, ["IncidentId"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    new_keys = source.join(target, "IncidentId", "left_anti").count()
    assert once.count() == target.count() + new_keys


def test_lookup_without_broadcast_spreads_null_keys(spark):
    left = spark.createDataFrame([(str(i), None if i % 2 else f"k{i % 10}") for i in range(200)],
                                 "id string, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(10)], "rk string, v int")
    out = lookup(left, right, "k", "rk", salt_col="id")
    assert out.count() == 200
    assert out.where("v IS NOT NULL").count() == 100
