"""The shared 14-column risk block of the reporting views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.risk import (SEVERITY_BUCKETS, has_casualties, has_fatalities,
                                       has_injuries, rounded_ratio, zero_if_null)

RISK_COLUMNS = [
    "IncidentCount", "TotalInjuries", "TotalFatalities", "TotalCasualties",
    "InjuryIncidentCount", "FatalIncidentCount", "CasualtyIncidentCount",
    "LowSeverityIncidentCount", "MediumSeverityIncidentCount", "HighSeverityIncidentCount",
    "CriticalSeverityIncidentCount", "UnknownSeverityIncidentCount",
    "FatalIncidentRate", "CasualtyIncidentRate",
]


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column (one partial aggregate, one column read)."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def risk_aggregates(inj: Column, fat: Column, severity: Column) -> list[Column]:
    """Aggregate expressions of the risk block (rates are added by ``finish_risk``).

    NULL counts read as 0 and negatives are kept.  Severity labels are compared
    ignoring case and trailing spaces; Unknown includes NULL; other labels are
    in no bucket.  All are algebraic, so Spark combines them map-side.
    """
    folded = F.upper(F.rtrim(severity))
    aggs = [
        F.count(F.lit(1)).alias("IncidentCount"),
        F.sum(zero_if_null(inj)).cast("long").alias("TotalInjuries"),
        F.sum(zero_if_null(fat)).cast("long").alias("TotalFatalities"),
        F.count_if(has_injuries(inj)).alias("InjuryIncidentCount"),
        F.count_if(has_fatalities(fat)).alias("FatalIncidentCount"),
        F.count_if(has_casualties(inj, fat)).alias("CasualtyIncidentCount"),
    ]
    for label in SEVERITY_BUCKETS:
        aggs.append(F.count_if(folded == label).alias(f"{label.title()}SeverityIncidentCount"))
    aggs.append(F.count_if(severity.isNull() | (folded == "UNKNOWN"))
                .alias("UnknownSeverityIncidentCount"))
    return aggs


def finish_risk(df: DataFrame, leading: list[str]) -> DataFrame:
    """Add TotalCasualties and the two rates; order columns as the views expose them."""
    out = (df.withColumn("TotalCasualties", F.col("TotalInjuries") + F.col("TotalFatalities"))
             .withColumn("FatalIncidentRate",
                         rounded_ratio(F.col("FatalIncidentCount"), F.col("IncidentCount")))
             .withColumn("CasualtyIncidentRate",
                         rounded_ratio(F.col("CasualtyIncidentCount"), F.col("IncidentCount"))))
    return out.select(*leading, *RISK_COLUMNS)
