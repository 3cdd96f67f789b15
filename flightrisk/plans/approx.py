"""Approximate and heavy-hitter summaries of the incident fact.

All are single aggregations whose per-partition partial states are small and
mergeable (HyperLogLog++ registers, quantile sketches, counts), so a hot year,
operator or airport is summarised map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.risk import zero_if_null
from flightrisk.plans import reports

Star = dict[str, DataFrame]


def approx_aircraft_per_operator(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct airframes (other than Unknown) per (year, operator).

    HyperLogLog++ with relative standard deviation ``rsd``; at 0.01 the
    allowed 5% error is five standard deviations.
    """
    base = reports.dated_fact(star, "OperatorKey", "AircraftKey", severity=False)
    airframe = F.when(F.col("AircraftKey") != -1, F.col("AircraftKey"))
    return base.groupBy("IncidentYear", "OperatorKey").agg(
        F.approx_count_distinct(airframe, rsd).cast("long").alias("ApproxAirframes"))


def approx_casualty_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of casualties per incident, per year.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most 1/``accuracy`` of the year's incidents.
    """
    base = reports.dated_fact(star, severity=False)
    cas = zero_if_null(F.col("InjuriesCount")).cast("long") + zero_if_null(F.col("FatalitiesCount"))
    q = F.percentile_approx(cas, [0.5, 0.9, 0.99], accuracy)
    agg = base.groupBy("IncidentYear").agg(F.count(F.lit(1)).alias("Incidents"), q.alias("_q"))
    return agg.select("IncidentYear", "Incidents",
                      F.col("_q")[0].cast("int").alias("P50Casualties"),
                      F.col("_q")[1].cast("int").alias("P90Casualties"),
                      F.col("_q")[2].cast("int").alias("P99Casualties"))


def heavy_hitter_airports(star: Star, min_share: float = 0.01) -> DataFrame:
    """Airports holding at least ``min_share`` of a year's incidents.

    Counts per (year, airport) are combined map-side, so the shuffled state is
    one row per year and airport however the incidents are skewed; the counts
    are therefore exact, well inside the allowed error, and the year totals
    come from the same small aggregate.
    """
    base = reports.dated_fact(star, "AirportKey", severity=False)
    per_airport = base.groupBy("IncidentYear", "AirportKey").agg(
        F.count(F.lit(1)).alias("ApproxIncidentCount"))
    totals = per_airport.groupBy(F.col("IncidentYear").alias("_y")).agg(
        F.sum("ApproxIncidentCount").alias("_total"))
    joined = per_airport.join(totals, per_airport["IncidentYear"] == totals["_y"])
    return joined.where(F.col("ApproxIncidentCount") >= F.col("_total") * F.lit(min_share)).select(
        "IncidentYear", "AirportKey", "ApproxIncidentCount")
