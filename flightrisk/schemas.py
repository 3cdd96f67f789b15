"""Column lists of the raw (bronze) inputs and the run-history tables."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

RAW_COLUMNS = {
    "ref_operator": [
        "operator_code", "operator_name", "operator_type", "country", "founded_year",
        "fleet_size", "alliance", "is_active", "created_at",
    ],
    "ref_airport": [
        "airport_code", "iata_code", "airport_name", "city", "state_province", "country",
        "region", "latitude", "longitude", "elevation_ft", "airport_type", "is_active",
        "created_at",
    ],
    "ref_aircraft": [
        "aircraft_registration", "aircraft_type_code", "manufacturer", "model",
        "manufacture_year", "operator_code", "engine_type", "engine_count",
        "max_seating_capacity", "aircraft_category", "is_active", "created_at",
    ],
    "incident_reports": [
        "incident_id", "report_number", "event_datetime", "airport_code", "operator_code",
        "aircraft_registration", "aircraft_type_code", "flight_number", "phase_of_flight",
        "event_type", "severity_level", "injuries_count", "fatalities_count",
        "aircraft_damage_level", "weather_condition", "narrative", "reported_by",
        "investigation_status", "created_at",
    ],
}
RAW_COLUMNS["incident_report_updates"] = RAW_COLUMNS["incident_reports"]

RAW_KEYS = {
    "ref_operator": "operator_code",
    "ref_airport": "airport_code",
    "ref_aircraft": "aircraft_registration",
    "incident_reports": "incident_id",
    "incident_report_updates": "incident_id",
}

LOG_TABLES = ("run_log", "step_log", "step_table_count_log")


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw table, in file order."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])
