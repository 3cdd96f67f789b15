"""Approximate summaries, near-duplicate search and the severity model."""

import itertools
import re

from pyspark.sql import functions as F

from flightrisk import jobs
from flightrisk.plans import approx, ml, reports


def test_approx_distinct_airframes_within_bounds(spark, sf_medium):
    star = jobs.open_warehouse(spark, sf_medium).star()
    est = approx.approx_aircraft_per_operator(star)
    base = reports.dated_fact(star, "OperatorKey", "AircraftKey")
    exact = base.groupBy("IncidentYear", "OperatorKey").agg(
        F.count_distinct(F.when(F.col("AircraftKey") != -1, F.col("AircraftKey"))).alias("exact"))
    joined = est.join(exact, ["IncidentYear", "OperatorKey"], "full")
    bad = joined.where(
        F.col("exact").isNull() | F.col("ApproxAirframes").isNull()
        | (F.abs(F.col("ApproxAirframes") - F.col("exact"))
           > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
        | ((F.col("exact") == 0) & (F.col("ApproxAirframes") != 0)))
    assert bad.count() == 0


def test_quantiles_are_observed_values_within_rank_error(spark, sf_medium):
    star = jobs.open_warehouse(spark, sf_medium).star()
    q = {r["IncidentYear"]: r for r in approx.approx_casualty_quantiles(star).collect()}
    base = reports.dated_fact(star).select(
        "IncidentYear", (F.coalesce("InjuriesCount", F.lit(0)) + F.coalesce("FatalitiesCount", F.lit(0))).alias("c"))
    values = {}
    for r in base.collect():
        values.setdefault(r["IncidentYear"], []).append(r["c"])
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[year]["Incidents"] == n
        for frac, col in ((0.5, "P50Casualties"), (0.9, "P90Casualties"), (0.99, "P99Casualties")):
            v = q[year][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (year, col)
            target = frac * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (year, col)


def test_heavy_hitters_match_exact_shares(spark, sf_medium):
    star = jobs.open_warehouse(spark, sf_medium).star()
    got = {(r[0], r[1]) for r in approx.heavy_hitter_airports(star).collect()}
    base = reports.dated_fact(star, "AirportKey")
    counts = base.groupBy("IncidentYear", "AirportKey").count()
    totals = base.groupBy("IncidentYear").agg(F.count(F.lit(1)).alias("t"))
    shares = counts.join(totals, "IncidentYear").select(
        "IncidentYear", "AirportKey", (F.col("count") / F.col("t")).alias("s")).collect()
    must = {(r[0], r[1]) for r in shares if r["s"] >= 0.01}
    never = {(r[0], r[1]) for r in shares if r["s"] < 0.009}
    assert must <= got and not (got & never)


def _made_up_narratives():
    # invented narratives: three families of near copies plus unrelated texts
    base = ("during approach the crew reported a bird strike on the left engine and "
            "requested priority landing the aircraft landed safely and was inspected by "
            "maintenance staff who found damage to the fan blades")
    other = ("while taxiing to the gate the aircraft collided with a service vehicle the "
             "wingtip was scratched and the passengers disembarked normally at the stand")
    rows = [("A1", base), ("A2", base + " report filed"), ("A3", base.replace("left", "right")),
            ("A4", base), ("B1", other), ("B2", other + " no injuries"), ("C1", "short text"),
            ("C2", "completely different narrative about weather radar failure in cruise "
                   "over the ocean with moderate turbulence and icing reported")]
    return rows


def _exact_pairs(rows, threshold):
    sets = {}
    for k, t in rows:
        w = re.findall(r"[^\W_]+", t)
        if len(w) >= 3:
            sets[k] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= threshold:
            out[(a, b)] = s
    return out


def test_severity_model_beats_class_priors_on_held_out_data(spark, sf_medium):
    incidents = jobs.silver_incidents(spark, sf_medium)
    scores = ml.held_out_scores(incidents)
    assert scores["accuracy"] >= scores["majority_accuracy"]
    assert scores["log_loss"] < scores["prior_log_loss"]


def test_linking_handles_a_long_chain(spark):
    from flightrisk.plans.linking import incident_occurrence_linking
    import datetime as dt
    # invented reports: report k shares an aircraft with k+1 or a flight with k+1, same day
    n = 300
    rows = [(f"I{k:04d}", dt.date(2024, 1, 1), f"R{k // 2}", f"F{(k + 1) // 2}") for k in range(n)]
    rows.append(("Z0001", dt.date(2024, 1, 2), "R0", "F0"))
    df = spark.createDataFrame(rows, "IncidentId string, EventDate date, AircraftRegistration string, FlightNumber string")
    out = {r[0]: (r[1], r[2]) for r in incident_occurrence_linking(df).collect()}
    assert all(out[f"I{k:04d}"] == ("I0000", n) for k in range(n))
    assert out["Z0001"] == ("Z0001", 1)


def test_severity_model_extracts_words_once_for_training(spark, sf_small, monkeypatch):
    trained_on = []

    class Recorded:
        def fit(self, features):
            trained_on.append(features)

    monkeypatch.setattr(ml, "severity_pipeline", Recorded)
    ml.train_severity_model(jobs.silver_incidents(spark, sf_small))
    plan = trained_on[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "tf" in trained_on[0].columns and "regexp_extract_all" not in plan and "Filter" not in plan


def test_jobs_on_silver_tables_build_no_star(spark, scratch, sf_small, monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_root", lambda *_: scratch)
    assert jobs.severity_classifier(spark, sf_small).count() > 0
    opened = jobs.open_warehouse(spark, sf_small, with_star=False)
    assert opened.current_version("silver") and not opened.current_version("platinum")
    assert jobs.open_warehouse(spark, sf_small).current_version("platinum")
