"""Platinum layer: a date dimension, three entity and seven category dimensions
with surrogate keys and Unknown members, and the incident fact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.calendar import calendar_columns, date_key
from flightrisk.operators.joins import lookup
from flightrisk.operators.aggregates import distinct_values
from flightrisk.operators.checks import union_all
from flightrisk.operators.keys import (not_unknown_label, number_in_order, number_within_groups,
                                       with_unknown_member)

UNKNOWN_DATE = dt.date(1900, 1, 1)


@dataclass(frozen=True)
class EntityDim:
    name: str
    silver: str
    key: str
    natural: str
    unknown: dict
    widen: dict = field(default_factory=dict)


@dataclass(frozen=True)
class CategoryDim:
    name: str
    column: str
    key: str


ENTITY_DIMS = (
    EntityDim("DimAirport", "RefAirport", "AirportKey", "AirportCode",
              {"AirportCode": "UNKNOWN", "AirportName": "Unknown Airport", "AirportType": "Unknown"},
              {"Latitude": "decimal(12,8)", "Longitude": "decimal(12,8)"}),
    EntityDim("DimOperator", "RefOperator", "OperatorKey", "OperatorCode",
              {"OperatorCode": "UNKNOWN", "OperatorName": "Unknown Operator",
               "OperatorType": "Unknown"}),
    EntityDim("DimAircraft", "RefAircraft", "AircraftKey", "AircraftRegistration",
              {"AircraftRegistration": "UNKNOWN", "Manufacturer": "Unknown", "Model": "Unknown",
               "AircraftCategory": "Unknown"}),
)

CATEGORY_DIMS = (
    CategoryDim("DimEventType", "EventType", "EventTypeKey"),
    CategoryDim("DimSeverity", "SeverityLevel", "SeverityKey"),
    CategoryDim("DimPhaseOfFlight", "PhaseOfFlight", "PhaseOfFlightKey"),
    CategoryDim("DimAircraftDamageLevel", "AircraftDamageLevel", "AircraftDamageLevelKey"),
    CategoryDim("DimWeatherCondition", "WeatherCondition", "WeatherConditionKey"),
    CategoryDim("DimReportedBy", "ReportedBy", "ReportedByKey"),
    CategoryDim("DimInvestigationStatus", "InvestigationStatus", "InvestigationStatusKey"),
)

DIM_KEYS = {"DimDate": ("DateKey", "Date"),
            **{d.name: (d.key, d.natural) for d in ENTITY_DIMS},
            **{d.name: (d.key, d.column) for d in CATEGORY_DIMS}}
DIM_NAMES = list(DIM_KEYS)
ENTITY_BY_NAME = {d.name: d for d in ENTITY_DIMS}
CATEGORY_BY_NAME = {d.name: d for d in CATEGORY_DIMS}

FACT_COLUMNS = [
    "IncidentId", "ReportNumber", "DateKey", "AirportKey", "OperatorKey", "AircraftKey",
    "EventTypeKey", "SeverityKey", "PhaseOfFlightKey", "InjuriesCount", "FatalitiesCount",
    "FlightNumber", "AircraftDamageLevelKey", "WeatherConditionKey", "ReportedByKey",
    "InvestigationStatusKey", "Narrative",
]


def dim_date(incidents: DataFrame) -> DataFrame:
    """Observed event dates only (no calendar filling), plus the Unknown row."""
    dates = (distinct_values(incidents, "EventDate").withColumnRenamed("EventDate", "d")
             .where(F.col("d") != F.lit(UNKNOWN_DATE)))
    dim = dates.select(*calendar_columns(F.col("d")))
    dim = dim.select(*[F.col(c).cast("int") if c in ("DateKey", "Year", "Quarter", "Month", "Day",
                                                      "WeekdayNum") else F.col(c)
                       for c in dim.columns])
    return with_unknown_member(dim, {"DateKey": -1, "Date": UNKNOWN_DATE, "Year": 1900,
                                     "Quarter": 1, "Month": 1, "MonthName": "Unknown", "Day": 1,
                                     "WeekdayNum": 1, "WeekdayName": "Unknown"})


def entity_dimension(silver: DataFrame, spec: EntityDim) -> DataFrame:
    """Every silver row (except an 'UNKNOWN' code) numbered 1..N in code order."""
    cols = [c for c in silver.columns if c != "DwhLoadDate"]
    members = silver.where(not_unknown_label(F.col(spec.natural))).select(*[
        F.col(c).cast(spec.widen[c]).alias(c) if c in spec.widen else F.col(c) for c in cols])
    dim = number_in_order(members, spec.natural, spec.key)
    return with_unknown_member(dim, {spec.key: -1, **spec.unknown})


def category_dimensions(incidents: DataFrame, specs=CATEGORY_DIMS) -> dict[str, DataFrame]:
    """Distinct observed labels numbered 1..N alphabetically, plus Unknown (-1).

    All dimensions share one distinct pass and one numbering job.
    """
    labels = union_all([
        incidents.select(F.lit(spec.name).alias("_dim"), F.col(spec.column).alias("_label"))
        .where(F.col("_label").isNotNull() & not_unknown_label(F.col("_label")))
        for spec in specs]).distinct()
    numbered = number_within_groups(labels, "_dim", "_label", "_key")
    dims = {}
    for spec in specs:
        dim = numbered.where(F.col("_dim") == spec.name).select(
            F.col("_key").alias(spec.key), F.col("_label").alias(spec.column))
        dims[spec.name] = with_unknown_member(dim, {spec.key: -1, spec.column: "Unknown"})
    return dims


def build_dimensions(silver: dict[str, DataFrame], parallel=None) -> dict[str, DataFrame]:
    """All eleven dimensions from the silver tables (lazy except key numbering).

    ``parallel``, when given, runs a dict of independent builders concurrently
    (the key numbering of each entity dimension is its own job).
    """
    incidents = silver["IncidentReports"]
    builders = {spec.name: (lambda spec=spec: entity_dimension(silver[spec.silver], spec))
                for spec in ENTITY_DIMS}
    builders["categories"] = lambda: category_dimensions(incidents)
    built = parallel(builders) if parallel else {k: fn() for k, fn in builders.items()}
    dims = {"DimDate": dim_date(incidents)}
    dims.update({spec.name: built[spec.name] for spec in ENTITY_DIMS})
    dims.update(built["categories"])
    return {name: dims[name] for name in DIM_NAMES}


def _resolve(fact: DataFrame, dim: DataFrame, natural_in_fact: str, natural_in_dim: str,
             key: str) -> DataFrame:
    """Add ``key``: the dimension key of the matching member, -1 for NULL or no match."""
    side = dim.select(F.col(natural_in_dim).alias(f"_nk_{key}"), F.col(key).alias(f"_k_{key}"))
    joined = lookup(fact, side, natural_in_fact, f"_nk_{key}", salt_col="IncidentId")
    return (joined.withColumn(key, F.coalesce(F.col(f"_k_{key}"), F.lit(-1)).cast("int"))
            .drop(f"_nk_{key}", f"_k_{key}"))


def fact_incidents(incidents: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per silver incident with every descriptor resolved to a key.

    DateKey is derived from the date itself (yyyyMMdd), which is exactly the key
    the date dimension gives each observed date; undated incidents and the
    reserved date 1900-01-01 get -1.  The other ten keys are lookups: small
    dimensions are broadcast, a large aircraft dimension is shuffle-joined.
    """
    d = F.col("EventDate")
    fact = incidents.withColumn(
        "DateKey",
        F.when(d.isNotNull() & (d != F.lit(UNKNOWN_DATE)), date_key(d)).otherwise(F.lit(-1)))
    for spec in ENTITY_DIMS:
        fact = _resolve(fact, dims[spec.name], spec.natural, spec.natural, spec.key)
    for spec in CATEGORY_DIMS:
        fact = _resolve(fact, dims[spec.name], spec.column, spec.column, spec.key)
    return fact.select(*FACT_COLUMNS)
