"""Data-quality reports and constraint checks of the warehouse tables.

The reports inform and never block; the three constraint checks are what the
platinum load runs before it publishes a new star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions import cleaning as cl
from flightrisk.operators.checks import (column_rule_counts, orphans_many, repeated_or_null,
                                         repeated_or_null_many, union_all)
from flightrisk.plans import star as st

BRONZE_KEYS = {"ref_operator": "operator_code", "ref_airport": "airport_code",
               "ref_aircraft": "aircraft_registration", "incident_reports": "incident_id"}
SILVER_KEYS = {"RefOperator": "OperatorCode", "RefAirport": "AirportCode",
               "RefAircraft": "AircraftRegistration", "IncidentReports": "IncidentId"}
LOG_KEYS = {"run_log": "RunId", "step_log": "StepLogId", "step_table_count_log": "CountLogId"}


# ----------------------------------------------------------------------------- bronze

def bronze_row_checks(table: str, df: DataFrame) -> DataFrame:
    """Row count, blank and conversion counters of one raw table in one pass."""
    key = BRONZE_KEYS[table]
    checks = [("ROW_COUNT", F.count(F.lit(1))),
              (f"{key}_null_or_blank", F.count_if(cl.is_blank(key)))]

    def fails(c, rule):
        return F.count_if(cl.text(c).isNotNull() & rule(c).isNull())

    if table == "ref_aircraft":
        checks += [("max_seating_capacity_null_or_blank", F.count_if(cl.is_blank("max_seating_capacity"))),
                   ("invalid_max_seating_capacity_format", fails("max_seating_capacity", cl.num_to_int)),
                   ("invalid_engine_count_format", fails("engine_count", cl.int_strict))]
    if table == "ref_airport":
        def bad(c):
            t = F.trim(F.col(c))
            ok = t.rlike(cl.NUM_PATTERN) & t.try_cast("decimal(18,6)").isNotNull()
            return cl.text(c).isNotNull() & ~ok
        checks.append(("invalid_lat_long_format", F.count_if(bad("latitude") | bad("longitude"))))
    if table == "incident_reports":
        checks += [("invalid_injuries_count_format", fails("injuries_count", cl.int_strict)),
                   ("invalid_fatalities_count_format", fails("fatalities_count", cl.int_strict)),
                   ("invalid_event_datetime_format", fails("event_datetime", cl.event_date))]
    agg = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (CheckName, IssueCount)").select(
        F.lit(f"bronze.{table}").alias("TableName"), "CheckName", "IssueCount")


def bronze_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Distinct non-blank keys (trailing spaces and case ignored) on two or more rows."""
    key = BRONZE_KEYS[table]
    folded = df.where(~cl.is_blank(key)).groupBy(cl.fold_key(key).alias("k")).count()
    return folded.agg(F.count_if(F.col("count") > 1).cast("long").alias("IssueCount")).select(
        F.lit(f"bronze.{table}").alias("TableName"), F.lit(f"duplicate_{key}").alias("CheckName"),
        "IssueCount")


def bronze_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Nineteen informational counts over the four raw tables, sorted by table and check."""
    parts = []
    for table in BRONZE_KEYS:
        parts.append(bronze_row_checks(table, raw[table]))
        parts.append(bronze_duplicate_keys(table, raw[table]))
    return union_all(parts).orderBy("TableName", "CheckName")


# ----------------------------------------------------------------------------- silver

UNTRIMMED_COLUMNS = {
    "RefOperator": ["OperatorCode", "OperatorName", "OperatorType", "Country", "Alliance"],
    "RefAirport": ["AirportCode", "IataCode", "City", "StateProvince", "Country", "Region",
                   "AirportType"],
    "RefAircraft": ["AircraftRegistration", "AircraftTypeCode", "Manufacturer", "Model",
                    "OperatorCode", "EngineType", "AircraftCategory"],
    "IncidentReports": ["IncidentId", "ReportNumber"],
}
NEGATIVE_OR_NULL_COLUMNS = {
    "IncidentReports": ["FatalitiesCount"],
    "RefAircraft": ["EngineCount", "MaxSeatingCapacity"],
    "RefAirport": ["ElevationFt"],
    "RefOperator": ["FoundedYear"],
}


def _row_issues(df: DataFrame, table: str, check: str, columns: list[str], bad) -> DataFrame:
    """One row per (offending row, column): the row's key and IssueCount 1."""
    key = SILVER_KEYS[table]
    flagged = df.select(F.col(key).alias("KeyValue"), F.array(*[
        F.when(bad(table, c), F.lit(c)) for c in columns]).alias("_cols"))
    return (flagged.select("KeyValue", F.explode("_cols").alias("ColumnName"))
            .where(F.col("ColumnName").isNotNull())
            .select(F.lit(check).alias("CheckName"), F.lit(table).alias("TableName"),
                    "ColumnName", "KeyValue", F.lit(1).cast("long").alias("IssueCount")))


def silver_quality_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver rows breaking key, whitespace and negative-or-missing rules."""
    parts = []
    for table, key in SILVER_KEYS.items():
        dup = repeated_or_null(silver[table], key, fold=False)
        parts.append(dup.select(F.lit("duplicate_or_null_key").alias("CheckName"),
                                F.lit(table).alias("TableName"), F.lit(key).alias("ColumnName"),
                                "KeyValue", "IssueCount"))

    def untrimmed(table, c):
        v = F.col(c)
        bad = v != F.trim(v)
        if table == "RefAirport" and c == "Country":
            return bad | v.isNull()
        return F.coalesce(bad, F.lit(False))

    def negative_or_null(table, c):
        return F.col(c).isNull() | (F.col(c) < 0)

    for table, cols in UNTRIMMED_COLUMNS.items():
        parts.append(_row_issues(silver[table], table, "untrimmed_text", cols, untrimmed))
    for table, cols in NEGATIVE_OR_NULL_COLUMNS.items():
        parts.append(_row_issues(silver[table], table, "negative_or_null", cols, negative_or_null))
    return union_all(parts)


# ----------------------------------------------------------------------------- platinum

def platinum_quality_report(star: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL surrogate keys across the eleven dimensions; empty when healthy."""
    found = repeated_or_null_many([(name, star[name], st.DIM_KEYS[name][0])
                                   for name in st.DIM_NAMES])
    return found.select(F.lit("duplicate_or_null_key").alias("CheckName"), "TableName",
                        "KeyValue", "IssueCount")


# ----------------------------------------------------------------------------- constraints

def check_unique_keys(silver: dict[str, DataFrame], star: dict[str, DataFrame],
                      logs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Primary and natural key values that repeat or are NULL (text keys folded)."""
    targets = [(t, silver[t], k) for t, k in SILVER_KEYS.items()]
    for name in st.DIM_NAMES:
        for col in st.DIM_KEYS[name]:
            targets.append((name, star[name], col))
    targets.append(("FactIncidents", star["FactIncidents"], "IncidentId"))
    for t, k in LOG_KEYS.items():
        if logs and t in logs:
            targets.append((t, logs[t], k))
    return repeated_or_null_many(targets)


def check_foreign_keys(star: dict[str, DataFrame],
                       logs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Child key values that are NULL or missing from their parent."""
    fact = star["FactIncidents"]
    pairs = [("FactIncidents", fact, st.DIM_KEYS[name][0], star[name], st.DIM_KEYS[name][0])
             for name in st.DIM_NAMES]
    if logs:
        pairs.append(("step_log", logs["step_log"], "RunId", logs["run_log"], "RunId"))
        pairs.append(("step_table_count_log", logs["step_table_count_log"], "StepLogId",
                      logs["step_log"], "StepLogId"))
    return orphans_many(pairs)


# Maximum text lengths of the silver columns, in characters.
SILVER_MAX_LENGTH = {
    "RefOperator": {"OperatorCode": 10, "OperatorName": 255, "OperatorType": 50, "Country": 100,
                    "Alliance": 50},
    "RefAirport": {"AirportCode": 10, "IataCode": 10, "AirportName": 255, "City": 100,
                   "StateProvince": 100, "Country": 100, "Region": 50, "AirportType": 50},
    "RefAircraft": {"AircraftRegistration": 20, "AircraftTypeCode": 10, "Manufacturer": 100,
                    "Model": 100, "OperatorCode": 10, "EngineType": 50, "AircraftCategory": 50},
    "IncidentReports": {"IncidentId": 50, "ReportNumber": 50, "AirportCode": 10,
                        "OperatorCode": 10, "AircraftRegistration": 20, "AircraftTypeCode": 10,
                        "FlightNumber": 20, "PhaseOfFlight": 50, "EventType": 100,
                        "SeverityLevel": 50, "AircraftDamageLevel": 50, "WeatherCondition": 50,
                        "Narrative": 2000, "ReportedBy": 50, "InvestigationStatus": 50},
}
DIM_REQUIRED = {
    "DimDate": ["DateKey", "Date", "Year", "Quarter", "Month", "MonthName", "Day", "WeekdayNum",
                "WeekdayName"],
    "DimAirport": ["AirportKey", "AirportCode", "AirportName"],
    "DimOperator": ["OperatorKey", "OperatorCode", "OperatorName"],
    "DimAircraft": ["AircraftKey", "AircraftRegistration"],
    **{d.name: [d.key, d.column] for d in st.CATEGORY_DIMS},
}
DIM_MAX_LENGTH = {"DimAirport": {"AirportName": 200}, "DimOperator": {"OperatorName": 200}}
STATUSES = ["Running", "Succeeded", "Failed"]
LOG_RULES = {
    "run_log": (["RunId", "PipelineName", "RunStatus", "StartTime", "CreatedAt"],
                {"RunStatus": STATUSES}),
    "step_log": (["StepLogId", "RunId", "StepName", "ProcedureName", "StepStatus", "StartTime",
                  "CreatedAt"], {"StepStatus": STATUSES}),
    "step_table_count_log": (["CountLogId", "StepLogId", "TableName", "RowCountValue",
                              "LoggedAt"], {}),
}


def check_column_rules(silver: dict[str, DataFrame], star: dict[str, DataFrame],
                       logs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations of not-null, maximum-length and allowed-value rules (counts above 0)."""
    parts = []
    for table, key in SILVER_KEYS.items():
        parts.append(column_rule_counts(silver[table], table, [key, "DwhLoadDate"],
                                        SILVER_MAX_LENGTH[table]))
    for name in st.DIM_NAMES:
        parts.append(column_rule_counts(star[name], name, DIM_REQUIRED[name],
                                        DIM_MAX_LENGTH.get(name)))
    fact_keys = ["IncidentId"] + [st.DIM_KEYS[n][0] for n in st.DIM_NAMES]
    parts.append(column_rule_counts(star["FactIncidents"], "FactIncidents", fact_keys))
    for table, (nn, allowed) in LOG_RULES.items():
        if logs and table in logs:
            parts.append(column_rule_counts(logs[table], table, nn, allowed=allowed))
    return union_all(parts).where(F.col("IssueCount") > 0)


def star_violations(silver: dict[str, DataFrame], star: dict[str, DataFrame]) -> list:
    """All constraint violations of a freshly built star (empty when it may be published).

    The three checks run concurrently; at most 20 examples of each are returned.
    """
    from flightrisk.plans.warehouse import run_concurrently
    checks = {"check_unique_keys": lambda: check_unique_keys(silver, star),
              "check_foreign_keys": lambda: check_foreign_keys(star),
              "check_column_rules": lambda: check_column_rules(silver, star)}
    results = run_concurrently({name: (lambda fn=fn: fn().limit(20).collect())
                                for name, fn in checks.items()})
    return [(name, *r) for name, rows in results.items() for r in rows]
