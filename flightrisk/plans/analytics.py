"""Further analyses over the star and the silver incidents.

Like the reporting views, each aggregates the narrow fact first and attaches
member attributes by key afterwards; bounded dimensions are broadcast after a
size check and a large aircraft dimension is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.functions.risk import has_fatalities, rounded_ratio, zero_if_null
from flightrisk.operators.joins import lookup
from flightrisk.plans import reports

Star = dict[str, DataFrame]


def _casualties():
    return zero_if_null(F.col("InjuriesCount").cast("long")) + zero_if_null(F.col("FatalitiesCount").cast("long"))


def monthly_incident_trend(star: Star) -> DataFrame:
    """Per calendar month (empty months included): incidents, casualties, fatal rate, rolling 12.

    The month axis spans the first to the last dated month, so it is bounded by
    the calendar, not by the data volume; the rolling sum runs over that axis.
    """
    fact = star["FactIncidents"].where(F.col("DateKey") != -1)
    month_index = (F.floor(F.col("DateKey") / 10000) * 12
                   + F.floor((F.col("DateKey") % 10000) / 100) - 1).cast("int")
    monthly = fact.groupBy(month_index.alias("_m")).agg(
        F.count(F.lit(1)).alias("IncidentCount"),
        F.sum(_casualties()).cast("long").alias("TotalCasualties"),
        F.count_if(has_fatalities(F.col("FatalitiesCount"))).alias("FatalIncidentCount"))
    span = monthly.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    axis = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("_axis"))
    filled = axis.join(monthly, axis["_axis"] == monthly["_m"], "left")
    zero = F.lit(0).cast("long")
    filled = filled.select(
        "_axis",
        (F.floor(F.col("_axis") / 12)).cast("int").alias("IncidentYear"),
        (F.col("_axis") % 12 + 1).cast("int").alias("IncidentMonth"),
        F.coalesce("IncidentCount", zero).alias("IncidentCount"),
        F.coalesce("TotalCasualties", zero).alias("TotalCasualties"),
        F.coalesce("FatalIncidentCount", zero).alias("FatalIncidentCount"))
    w = Window.orderBy("_axis").rowsBetween(-11, 0)
    return filled.select(
        "IncidentYear", "IncidentMonth", "IncidentCount", "TotalCasualties", "FatalIncidentCount",
        rounded_ratio(F.col("FatalIncidentCount"), F.col("IncidentCount")).alias("FatalIncidentRate"),
        F.sum("IncidentCount").over(w).cast("long").alias("Rolling12IncidentCount"))


def operator_year_change(star: Star) -> DataFrame:
    """Each operator's incident and fatal counts against its previous year (0 when absent)."""
    safety = reports.operator_safety(star).where(F.col("IncidentYear") != 1900).select(
        "IncidentYear", "OperatorKey", "OperatorCode", "IncidentCount", "FatalIncidentCount")
    prev = safety.select((F.col("IncidentYear") + 1).alias("_y"), F.col("OperatorKey").alias("_k"),
                         F.col("IncidentCount").alias("_pi"),
                         F.col("FatalIncidentCount").alias("_pf"))
    out = safety.join(prev, (safety["IncidentYear"] == prev["_y"])
                      & (safety["OperatorKey"] == prev["_k"]), "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "IncidentYear", "OperatorKey", "OperatorCode", "IncidentCount",
        F.coalesce("_pi", zero).alias("PrevYearIncidentCount"),
        (F.col("IncidentCount") - F.coalesce("_pi", zero)).alias("IncidentChange"),
        "FatalIncidentCount", F.coalesce("_pf", zero).alias("PrevYearFatalIncidentCount"))


def top_fatal_operators(star: Star, n: int = 10) -> DataFrame:
    """Each year's n operators with the most fatal incidents (ties broken by incidents, code)."""
    safety = reports.operator_safety(star).where(
        (F.col("IncidentYear") != 1900) & (F.col("OperatorKey") != -1)
        & (F.col("FatalIncidentCount") > 0))
    w = Window.partitionBy("IncidentYear").orderBy(
        F.desc("FatalIncidentCount"), F.desc("IncidentCount"), F.asc("OperatorCode"))
    ranked = safety.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= n)
    return ranked.select("IncidentYear", "Rank", "OperatorKey", "OperatorCode",
                         "FatalIncidentCount", "IncidentCount", "FatalIncidentRate")


def airport_region_rollup(star: Star) -> DataFrame:
    """Incident totals at (region, country, year), (region, year), (year) and overall levels."""
    base = reports.dated_fact(star, "AirportKey", severity=False)
    per_airport = base.groupBy("IncidentYear", "AirportKey").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(has_fatalities(F.col("FatalitiesCount"))).alias("_f"),
        F.sum(_casualties()).cast("long").alias("_c"))
    airports = star["DimAirport"].select(F.col("AirportKey").alias("_ak"),
                                         F.col("Region").alias("AirportRegion"),
                                         F.col("Country").alias("AirportCountry"))
    located = lookup(per_airport, airports, "AirportKey", "_ak")
    rolled = located.rollup("IncidentYear", "AirportRegion", "AirportCountry").agg(
        F.sum("_n").cast("long").alias("IncidentCount"),
        F.sum("_f").cast("long").alias("FatalIncidentCount"),
        F.sum("_c").cast("long").alias("TotalCasualties"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "region_country_year").when(F.col("_g") == 1, "region_year")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("Level"), "IncidentYear", "AirportRegion", "AirportCountry",
                         "IncidentCount", "FatalIncidentCount", "TotalCasualties")


def manufacturer_risk(star: Star) -> DataFrame:
    """Per year and manufacturer (case-folded): incidents, airframes, fatal incidents, rate."""
    base = reports.dated_fact(star, "AircraftKey", severity=False)
    aircraft = star["DimAircraft"].select(F.col("AircraftKey").alias("_ak"), "Manufacturer")
    # the fact is combined by airframe first, so that a key with many incidents joins as few rows
    per_aircraft = base.groupBy("IncidentYear", "AircraftKey").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(has_fatalities(F.col("FatalitiesCount"))).alias("_f"),
        F.sum(_casualties()).alias("_c"))
    joined = lookup(per_aircraft, aircraft, "AircraftKey", "_ak")
    m = F.upper(F.trim(F.col("Manufacturer")))
    joined = joined.withColumn("Manufacturer", F.when(m != "UNKNOWN", m))
    agg = joined.groupBy("IncidentYear", "Manufacturer").agg(
        F.sum("_n").alias("IncidentCount"), F.count_if(F.col("AircraftKey") != -1).alias("Airframes"),
        F.sum("_f").alias("FatalIncidentCount"), F.sum("_c").alias("TotalCasualties"))
    return agg.select("IncidentYear", "Manufacturer", "IncidentCount", "Airframes",
                      "FatalIncidentCount", "TotalCasualties",
                      rounded_ratio(F.col("FatalIncidentCount"), F.col("IncidentCount"))
                      .alias("FatalIncidentRate"))


def fleet_exposure(star: Star) -> DataFrame:
    """Per operator: stated fleet, airframes in the master, all-year incidents, per-airframe rate."""
    ops = star["DimOperator"].where(F.col("OperatorKey") != -1).select(
        "OperatorKey", "OperatorCode", "FleetSize")
    fleet = (star["DimAircraft"].where(F.col("AircraftKey") != -1)
             .groupBy(F.col("OperatorCode").alias("_oc")).agg(F.count(F.lit(1)).alias("_a")))
    incidents = star["FactIncidents"].groupBy(F.col("OperatorKey").alias("_ok")).agg(
        F.count(F.lit(1)).alias("_i"))
    out = (lookup(ops, fleet, "OperatorCode", "_oc")
           .join(incidents, F.col("OperatorKey") == incidents["_ok"], "left"))
    zero = F.lit(0).cast("long")
    a, i = F.coalesce("_a", zero), F.coalesce("_i", zero)
    return out.select("OperatorKey", "OperatorCode", "FleetSize", a.alias("AircraftInMaster"),
                      i.alias("IncidentCount"),
                      rounded_ratio(i, a, scale=4, precision=18).alias("IncidentsPerAircraft"))


def alliance_safety(star: Star) -> DataFrame:
    """Per year and alliance: operators involved, incidents, fatal incidents, casualties, rate."""
    base = reports.dated_fact(star, "OperatorKey", severity=False)
    per_op = base.groupBy("IncidentYear", "OperatorKey").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(has_fatalities(F.col("FatalitiesCount"))).alias("_f"),
        F.sum(_casualties()).cast("long").alias("_c"))
    ops = star["DimOperator"].select(F.col("OperatorKey").alias("_ok"), "Alliance")
    joined = lookup(per_op, ops, "OperatorKey", "_ok")
    agg = joined.groupBy("IncidentYear", "Alliance").agg(
        F.count(F.lit(1)).alias("Operators"),
        F.sum("_n").cast("long").alias("IncidentCount"),
        F.sum("_f").cast("long").alias("FatalIncidentCount"),
        F.sum("_c").cast("long").alias("TotalCasualties"))
    return agg.select("IncidentYear", "Alliance", "Operators", "IncidentCount",
                      "FatalIncidentCount", "TotalCasualties",
                      rounded_ratio(F.col("FatalIncidentCount"), F.col("IncidentCount"))
                      .alias("FatalIncidentRate"))


def investigation_backlog(incidents: DataFrame) -> DataFrame:
    """Incidents whose investigation is not CLOSED, by status and event year."""
    open_ = incidents.where(F.col("InvestigationStatus").isNull()
                            | (F.col("InvestigationStatus") != "CLOSED"))
    return open_.groupBy("InvestigationStatus", F.year("EventDate").alias("EventYear")).agg(
        F.count(F.lit(1)).alias("OpenIncidents"),
        F.min("EventDate").alias("OldestEventDate"),
        F.count_if(has_fatalities(F.col("FatalitiesCount"))).alias("WithFatalities"))
