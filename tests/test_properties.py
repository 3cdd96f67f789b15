"""Property tests of the exactness-critical helpers."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightrisk.functions.risk import rounded_ratio
from flightrisk.operators.keys import number_in_order, number_within_groups

pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_rounded_ratio_is_exact_half_up(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), scale=4, precision=18).alias("r")).collect()
    for r in got:
        if r["d"] == 0:
            assert r["r"] is None
        else:
            want = (Decimal(r["n"]) / Decimal(r["d"])).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            assert r["r"] == want


@settings(max_examples=8, deadline=None)
@given(st.sets(st.text(alphabet="abcXYZ 0189-", min_size=1, max_size=6), min_size=1, max_size=60),
       st.integers(1, 7))
def test_number_in_order_matches_sorted_position(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(parts)
    got = {r["code"]: r["Key"] for r in number_in_order(df, "code", "Key").collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(values, key=lambda s: s.encode("utf-8")))}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.sets(st.tuples(st.sampled_from(["A", "B", "C"]), st.text(alphabet="xyz", min_size=1, max_size=4)),
               min_size=1, max_size=40))
def test_number_within_groups_restarts_per_group(spark, pairs_):
    df = spark.createDataFrame(sorted(pairs_), "g string, v string").repartition(3)
    got = {(r["g"], r["v"]): r["K"] for r in number_within_groups(df, "g", "v", "K").collect()}
    for g in {p[0] for p in pairs_}:
        members = sorted(v for gg, v in pairs_ if gg == g)
        assert [got[(g, v)] for v in members] == list(range(1, len(members) + 1))
