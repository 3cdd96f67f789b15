"""History of each airframe's owner and attributes, from repeated records of the aircraft master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.functions.cleaning import code, record_time
from flightrisk.operators.dedupe import KEY, choice_order, drop_blank_keys
from flightrisk.plans.silver import AIRCRAFT, cleaned_columns


def aircraft_history(raw: DataFrame) -> DataFrame:
    """One row per period in which an airframe's cleaned columns stay the same.

    A record holds from its record time, or from the beginning (a NULL ValidFrom) if that is
    missing or unreadable.  Of several records with one time, the one that the silver table
    would choose counts.  Periods follow each other without gaps; the last one is current.
    """
    formats = list(AIRCRAFT.created_formats)
    records = drop_blank_keys(raw, AIRCRAFT.key).withColumn(KEY, code(AIRCRAFT.key)).withColumn(
        "ValidFrom", record_time("created_at", formats))
    best = Window.partitionBy(KEY, "ValidFrom").orderBy(*choice_order(raw, AIRCRAFT.key, "created_at", formats))
    chosen = records.withColumn("_place", F.row_number().over(best)).where("_place = 1").select(*cleaned_columns(AIRCRAFT), "ValidFrom")

    names = [name for name, _, _ in AIRCRAFT.rules]
    in_time = Window.partitionBy(AIRCRAFT.silver_key).orderBy(F.col("ValidFrom").asc_nulls_first())
    periods = chosen.withColumn("_now", F.struct(*names)).withColumn("_before", F.lag("_now").over(in_time)).where(
        ~F.col("_now").eqNullSafe(F.col("_before")))
    return periods.withColumn("ValidTo", F.lead("ValidFrom").over(in_time)).select(
        *names, "ValidFrom", "ValidTo", F.col("ValidTo").isNull().alias("IsCurrent"))
