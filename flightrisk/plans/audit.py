"""Audits of the silver load: what was kept, rejected, unreadable, overridden or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions import cleaning as cl
from flightrisk.functions.risk import rounded_ratio
from flightrisk.operators.checks import union_all
from flightrisk.operators.dedupe import KEY, rejected_rows
from flightrisk.operators.joins import lookup
from flightrisk.plans import silver as sv

CATEGORY_COLUMNS = ["EventType", "SeverityLevel", "PhaseOfFlight", "AircraftDamageLevel",
                    "WeatherCondition", "ReportedBy", "InvestigationStatus"]


def bronze_silver_reconciliation(raw: dict[str, DataFrame],
                                 silver_counts: dict[str, int]) -> DataFrame:
    """Raw rows, rows with a blank key, rows that repeat a key, and silver rows, per raw table.

    Each is counted by itself, so that a row lost on the way shows as a difference.
    """
    parts = []
    for spec in sv.SPECS.values():
        counts = raw[spec.raw].agg(F.count(F.lit(1)).alias("RawRows"),
                                   F.count_if(cl.is_blank(spec.key)).alias("BlankKeyRows"),
                                   F.count_distinct(cl.code(spec.key)).alias("_keys"))
        silver_rows = F.lit(silver_counts[spec.name]).cast("long")
        parts.append(counts.select(
            F.lit(spec.raw).alias("TableName"), "RawRows", "BlankKeyRows",
            (F.col("RawRows") - F.col("BlankKeyRows") - F.col("_keys")).alias("DuplicateRowsDropped"),
            silver_rows.alias("SilverRows")))
    return union_all(parts)


def incident_rejects(raw_incidents: DataFrame) -> DataFrame:
    """Raw incident rows silver does not keep, with the reason and the kept key."""
    spec = sv.INCIDENTS
    rejects = rejected_rows(raw_incidents, spec.key, "created_at", list(spec.created_formats))
    return rejects.select(*raw_incidents.columns, "RejectReason",
                          F.col(KEY).alias("KeptIncidentId"))


def unparsed_event_dates(raw_incidents: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty event date texts the date rule cannot read."""
    t = F.trim(F.col("event_datetime"))
    bad = raw_incidents.where((t != "") & cl.event_date("event_datetime").isNull())
    return bad.groupBy(t.alias("RawValue")).agg(F.count(F.lit(1)).alias("RowCount"))


def unmatched_references(silver: dict[str, DataFrame]) -> DataFrame:
    """Codes used by silver incidents that have no row in the matching master."""
    incidents = silver["IncidentReports"]
    parts = []
    for ref_type, column, master, key in (
            ("airport", "AirportCode", "RefAirport", "AirportCode"),
            ("operator", "OperatorCode", "RefOperator", "OperatorCode"),
            ("aircraft", "AircraftRegistration", "RefAircraft", "AircraftRegistration")):
        used = (incidents.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("CodeValue"))
                .agg(F.count(F.lit(1)).alias("IncidentCount")))
        keys = silver[master].select(F.col(key).alias("_k"))
        missing = used.join(keys, used["CodeValue"] == keys["_k"], "left_anti")
        parts.append(missing.select(F.lit(ref_type).alias("ReferenceType"), "CodeValue",
                                    "IncidentCount"))
    return union_all(parts)


def master_override_audit(raw_incidents: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Incidents whose operator or type was replaced by the aircraft master's value."""
    kept = sv.kept_raw_rows(raw_incidents, sv.INCIDENTS).select(
        F.col(KEY).alias("IncidentId"),
        cl.code("aircraft_registration").alias("AircraftRegistration"),
        cl.code("operator_code").alias("ReportedOperatorCode"),
        cl.code("aircraft_type_code").alias("ReportedTypeCode"))
    master = aircraft.select(F.col("AircraftRegistration").alias("_reg"),
                             F.col("OperatorCode").alias("MasterOperatorCode"),
                             F.col("AircraftTypeCode").alias("MasterTypeCode"))
    joined = lookup(kept, master, "AircraftRegistration", "_reg", salt_col="IncidentId")

    def changed(master_col, reported_col):
        m, r = F.col(master_col), F.col(reported_col)
        return m.isNotNull() & (r.isNull() | (m != r))

    out = joined.select("IncidentId", "AircraftRegistration", "ReportedOperatorCode",
                        "MasterOperatorCode", "ReportedTypeCode", "MasterTypeCode",
                        changed("MasterOperatorCode", "ReportedOperatorCode").alias("OperatorChanged"),
                        changed("MasterTypeCode", "ReportedTypeCode").alias("TypeChanged"))
    return out.where(F.col("OperatorChanged") | F.col("TypeChanged"))


def category_value_counts(incidents: DataFrame) -> DataFrame:
    """Occurrences of every category label (NULL included) and whether it resolves to Unknown."""
    stack = ", ".join(f"'{c}', {c}" for c in CATEGORY_COLUMNS)
    long = incidents.selectExpr(f"stack({len(CATEGORY_COLUMNS)}, {stack}) as (ColumnName, Value)")
    counted = long.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("IncidentCount"))
    unknown = F.col("Value").isNull() | (F.upper(F.rtrim("Value")) == "UNKNOWN")
    return counted.select("ColumnName", "Value", "IncidentCount", unknown.alias("ResolvesToUnknown"))


def _as_text(c):
    return c.cast("string")


def master_value_conflicts(raw: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Where repeated master records disagree on a cleaned value, and the value silver kept.

    Only keys on two or more rows can disagree, so those keys are found first
    (a partial aggregate) and only their rows are unpivoted and compared.  The silver
    rows meet the conflicts as they are, one for each key, and are never unpivoted.
    Masters may be large, so none of these joins collects a side for broadcasting.
    """
    parts = []
    for spec in (sv.OPERATOR, sv.AIRPORT, sv.AIRCRAFT):
        rows = raw[spec.raw].where(~cl.is_blank(spec.key)).withColumn("KeyValue", cl.code(spec.key))
        repeated = rows.groupBy(F.col("KeyValue").alias("_rk")).agg(
            F.count(F.lit(1)).alias("Rows")).where(F.col("Rows") > 1)
        cand = rows.join(repeated.hint("merge"), rows["KeyValue"] == repeated["_rk"])
        value_rules = [r for r in spec.rules[1:]]
        cleaned = cand.select("KeyValue", "Rows", *[
            _as_text(sv.RULES[rule](rawc)).alias(name) for name, rule, rawc in value_rules])
        names = [r[0] for r in value_rules]
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        long = cleaned.selectExpr("KeyValue", "Rows",
                                  f"stack({len(names)}, {stack}) as (ColumnName, Value)")
        grouped = long.groupBy("KeyValue", "ColumnName").agg(
            F.first("Rows").alias("Rows"),
            (F.count_distinct("Value") + F.max(F.col("Value").isNull().cast("int")))
            .alias("DistinctValues"))
        conflicts = grouped.where(F.col("DistinctValues") >= 2)
        kept = silver[spec.name].select(F.col(spec.silver_key).alias("_sk"), *[
            _as_text(F.col(n)).alias(n) for n in names])
        value = F.coalesce(*[F.when(F.col("ColumnName") == n, F.col(n)) for n in names])
        out = conflicts.join(kept.hint("merge"), conflicts["KeyValue"] == kept["_sk"], "left").withColumn("KeptValue", value)
        parts.append(out.select(F.lit(spec.raw).alias("TableName"), "KeyValue", "ColumnName",
                                F.col("DistinctValues").cast("long").alias("DistinctValues"),
                                F.col("Rows").cast("long").alias("Rows"), "KeptValue"))
    return union_all(parts)


def incident_update_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per incident in both tables, each silver column whose cleaned value changes.

    The tables are joined once, row by row; only values that differ become rows.
    """
    names = [c for c in old.columns if c not in ("IncidentId", "DwhLoadDate")]
    before = old.select("IncidentId", *[_as_text(F.col(n)).alias(f"_old_{n}") for n in names])
    after = new.select(F.col("IncidentId").alias("_id"), *[_as_text(F.col(n)).alias(f"_new_{n}") for n in names])
    values = F.array(*[F.struct(F.lit(n).alias("ColumnName"), F.col(f"_old_{n}").alias("OldValue"),
                                F.col(f"_new_{n}").alias("NewValue")) for n in names])
    changed = F.filter(values, lambda v: ~v["OldValue"].eqNullSafe(v["NewValue"]))
    return before.join(after, F.col("IncidentId") == F.col("_id")).select("IncidentId", F.inline(changed))


def reporting_lag(raw_incidents: DataFrame) -> DataFrame:
    """Days from event to record date of each kept incident row, per event year."""
    kept = sv.kept_raw_rows(raw_incidents, sv.INCIDENTS)
    event = cl.event_date("event_datetime")
    recorded = F.to_date(cl.record_time("created_at", cl.INCIDENT_CREATED_FORMATS))
    lagged = kept.select(event.alias("_e"), recorded.alias("_r")).where(
        F.col("_e").isNotNull() & F.col("_r").isNotNull()).select(
        F.year("_e").alias("IncidentYear"), F.datediff("_r", "_e").alias("_lag"))
    agg = lagged.groupBy("IncidentYear").agg(
        F.count(F.lit(1)).alias("Reports"),
        F.avg("_lag").cast("double").alias("AvgLagDays"),
        F.max("_lag").cast("int").alias("MaxLagDays"),
        F.count_if(F.col("_lag") > 30).alias("LateReports"))
    return agg.withColumn("LateShare", rounded_ratio(F.col("LateReports"), F.col("Reports")))
