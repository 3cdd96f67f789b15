"""Group incident reports that describe the same occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.operators.graph import min_label_components


def incident_occurrence_linking(incidents: DataFrame) -> DataFrame:
    """Occurrences: incidents linked by the same date and aircraft or flight, transitively.

    OccurrenceId is the smallest IncidentId of the occurrence; unlinked
    incidents are occurrences of size 1.
    """
    d = F.col("EventDate").cast("string")
    by_aircraft = incidents.where(F.col("EventDate").isNotNull()
                                  & F.col("AircraftRegistration").isNotNull()).select(
        "IncidentId", F.concat(F.lit("A|"), d, F.lit("|"), F.col("AircraftRegistration")).alias("g"))
    by_flight = incidents.where(F.col("EventDate").isNotNull()
                                & F.col("FlightNumber").isNotNull()).select(
        "IncidentId", F.concat(F.lit("F|"), d, F.lit("|"), F.col("FlightNumber")).alias("g"))
    labels = min_label_components(by_aircraft.unionByName(by_flight), "IncidentId", "g")
    ids = incidents.select("IncidentId")
    assigned = ids.join(labels, "IncidentId", "left").select(
        "IncidentId", F.coalesce(F.col("label"), F.col("IncidentId")).alias("OccurrenceId"))
    sizes = assigned.groupBy(F.col("OccurrenceId").alias("_o")).agg(
        F.count(F.lit(1)).alias("OccurrenceSize"))
    return assigned.join(sizes, assigned["OccurrenceId"] == sizes["_o"]).select(
        "IncidentId", "OccurrenceId", "OccurrenceSize")
