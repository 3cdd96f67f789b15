"""Silver layer: one typed, cleaned row per natural key of each raw table.

Each table is described by a small spec (raw key, record-time formats and one
rule per output column); one builder turns any spec into a DataFrame:
blank-key filter, one-row-per-key choice, then a single projection of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.functions import cleaning as cl
from flightrisk.operators.dedupe import KEY, keep_one_per_key
from flightrisk.operators.joins import lookup

RULES = {
    "code": cl.code,
    "text": cl.text,
    "int": cl.int_strict,
    "num": cl.num_to_int,
    "small": cl.small_count,
    "coord": cl.coordinate,
    "flag": cl.flag,
    "region": cl.region,
    "date": cl.event_date,
    "narrative": cl.narrative,
}


@dataclass(frozen=True)
class SilverSpec:
    name: str                     # silver table name
    raw: str                      # raw table name
    key: str                      # raw key column
    created_formats: tuple        # record-time formats used to order repeats
    rules: tuple                  # (silver column, rule, raw column)

    @property
    def silver_key(self) -> str:
        return self.rules[0][0]

    @property
    def columns(self) -> list[str]:
        return [r[0] for r in self.rules] + ["DwhLoadDate"]


OPERATOR = SilverSpec("RefOperator", "ref_operator", "operator_code",
                      tuple(cl.MASTER_CREATED_FORMATS), (
    ("OperatorCode", "code", "operator_code"),
    ("OperatorName", "text", "operator_name"),
    ("OperatorType", "code", "operator_type"),
    ("Country", "text", "country"),
    ("FoundedYear", "int", "founded_year"),
    ("FleetSize", "num", "fleet_size"),
    ("Alliance", "code", "alliance"),
    ("IsActive", "flag", "is_active"),
))

AIRPORT = SilverSpec("RefAirport", "ref_airport", "airport_code",
                     tuple(cl.MASTER_CREATED_FORMATS), (
    ("AirportCode", "code", "airport_code"),
    ("IataCode", "code", "iata_code"),
    ("AirportName", "text", "airport_name"),
    ("City", "text", "city"),
    ("StateProvince", "text", "state_province"),
    ("Country", "text", "country"),
    ("Region", "region", "region"),
    ("Latitude", "coord", "latitude"),
    ("Longitude", "coord", "longitude"),
    ("ElevationFt", "num", "elevation_ft"),
    ("AirportType", "code", "airport_type"),
    ("IsActive", "flag", "is_active"),
))

AIRCRAFT = SilverSpec("RefAircraft", "ref_aircraft", "aircraft_registration",
                      tuple(cl.MASTER_CREATED_FORMATS), (
    ("AircraftRegistration", "code", "aircraft_registration"),
    ("AircraftTypeCode", "code", "aircraft_type_code"),
    ("Manufacturer", "text", "manufacturer"),
    ("Model", "text", "model"),
    ("ManufactureYear", "num", "manufacture_year"),
    ("OperatorCode", "code", "operator_code"),
    ("EngineType", "code", "engine_type"),
    ("EngineCount", "small", "engine_count"),
    ("MaxSeatingCapacity", "num", "max_seating_capacity"),
    ("AircraftCategory", "code", "aircraft_category"),
    ("IsActive", "flag", "is_active"),
))

INCIDENTS = SilverSpec("IncidentReports", "incident_reports", "incident_id",
                       tuple(cl.INCIDENT_CREATED_FORMATS), (
    ("IncidentId", "code", "incident_id"),
    ("ReportNumber", "text", "report_number"),
    ("EventDate", "date", "event_datetime"),
    ("AirportCode", "code", "airport_code"),
    ("OperatorCode", "code", "operator_code"),
    ("AircraftRegistration", "code", "aircraft_registration"),
    ("AircraftTypeCode", "code", "aircraft_type_code"),
    ("FlightNumber", "code", "flight_number"),
    ("PhaseOfFlight", "code", "phase_of_flight"),
    ("EventType", "code", "event_type"),
    ("SeverityLevel", "code", "severity_level"),
    ("InjuriesCount", "int", "injuries_count"),
    ("FatalitiesCount", "int", "fatalities_count"),
    ("AircraftDamageLevel", "code", "aircraft_damage_level"),
    ("WeatherCondition", "code", "weather_condition"),
    ("Narrative", "narrative", "narrative"),
    ("ReportedBy", "code", "reported_by"),
    ("InvestigationStatus", "code", "investigation_status"),
))

SPECS = {s.name: s for s in (OPERATOR, AIRPORT, AIRCRAFT, INCIDENTS)}
SPEC_BY_RAW = {s.raw: s for s in SPECS.values()}


def load_time_literal(at: str) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal in whole seconds."""
    return F.date_trunc("second", F.lit(at).cast("timestamp_ntz")).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, at: str) -> DataFrame:
    """Add ``DwhLoadDate``: one literal per run, so every row of a load shares it."""
    return df.withColumn("DwhLoadDate", load_time_literal(at))


def cleaned_columns(spec: SilverSpec) -> list[Column]:
    return [RULES[rule](raw).alias(name) for name, rule, raw in spec.rules]


def kept_raw_rows(raw: DataFrame, spec: SilverSpec) -> DataFrame:
    """The raw row chosen for each key (raw columns plus ``_key``)."""
    return keep_one_per_key(raw, spec.key, "created_at", list(spec.created_formats))


def clean(raw: DataFrame, spec: SilverSpec) -> DataFrame:
    """Blank-key drop, one row per key, and the column rules (no load time).

    The choice leaves each partition in key order.  Taking the key from there, instead of
    cleaning it again, lets Spark see that, so that storing in this order needs no sort.
    """
    return kept_raw_rows(raw, spec).select(F.col(KEY).alias(spec.silver_key), *cleaned_columns(spec)[1:])


def build_master(raw: DataFrame, spec: SilverSpec, load_time: str) -> DataFrame:
    """Silver operator, airport or aircraft table."""
    return stamp_load_time(clean(raw, spec), load_time)


def apply_master_override(incidents: DataFrame, aircraft: DataFrame) -> DataFrame:
    """The aircraft master's operator and type replace the report's own when not NULL."""
    master = aircraft.select(F.col("AircraftRegistration").alias("_m_reg"),
                             F.col("OperatorCode").alias("_m_op"),
                             F.col("AircraftTypeCode").alias("_m_type"))
    joined = lookup(incidents, master, "AircraftRegistration", "_m_reg", salt_col="IncidentId")
    cols = [F.coalesce(F.col("_m_op"), F.col("OperatorCode")).alias("OperatorCode")
            if c == "OperatorCode" else
            F.coalesce(F.col("_m_type"), F.col("AircraftTypeCode")).alias("AircraftTypeCode")
            if c == "AircraftTypeCode" else F.col(c)
            for c in incidents.columns]
    return joined.select(*cols)


def build_incidents(raw: DataFrame, aircraft: DataFrame, load_time: str) -> DataFrame:
    """Silver incident table; ``aircraft`` is the silver aircraft table of the same run."""
    cleaned = clean(raw, INCIDENTS)
    return stamp_load_time(apply_master_override(cleaned, aircraft), load_time)


