"""Merging a later batch of incident reports into the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.operators.checks import union_all
from flightrisk.operators.keys import not_unknown_label, number_within_groups
from flightrisk.plans import silver as sv
from flightrisk.plans import star as st
from flightrisk.plans.warehouse import LayerWrite, Warehouse, now_seconds, replace_tables, run_concurrently
from flightrisk.sources.upsert import upsert_by_key


def _write_merged(wh: Warehouse, batch_raw: DataFrame, load_time: str | None) -> tuple[LayerWrite, DataFrame]:
    """Write, but don't publish, the silver incidents after a batch; also returns the batch, cleaned and stored."""
    current = wh.silver()
    cleaned = wh.begin("batch").write(
        "IncidentReports", sv.build_incidents(batch_raw, current["RefAircraft"], load_time or now_seconds()))
    write = wh.begin("silver")
    write.write("IncidentReports", upsert_by_key(current["IncidentReports"], cleaned, ["IncidentId"]), sort_within=["IncidentId"])
    return write, cleaned


def merge_incident_batch(wh: Warehouse, batch_raw: DataFrame, load_time: str | None = None) -> DataFrame:
    """Replace matching incidents, insert new ones, keep the rest; return the stored table.

    The batch is cleaned by the silver incident rules with the stored aircraft master, so its
    keys are unique.  Applying the same batch twice gives the same table.  The masters stay
    as they are stored.
    """
    write, _ = _write_merged(wh, batch_raw, load_time)
    replace_tables(write)
    return write.written["IncidentReports"]


def grown_date_dimension(dim: DataFrame, incidents: DataFrame) -> DataFrame:
    """``dim`` and a member for each date that it lacks."""
    found = st.dim_date(incidents)
    return dim.unionByName(found.join(dim.select("DateKey"), "DateKey", "left_anti").select(*dim.columns))


def grown_category_dimensions(dims: dict[str, DataFrame], incidents: DataFrame) -> dict[str, DataFrame]:
    """All category dimensions with new labels numbered on from each one's highest key, in binary order."""
    labelled = lambda df, spec: df.select(F.lit(spec.name).alias("dim"), F.col(spec.column).alias("label"))
    seen = union_all([labelled(incidents, spec) for spec in st.CATEGORY_DIMS]).where(
        F.col("label").isNotNull() & not_unknown_label(F.col("label"))).distinct()
    known = union_all([labelled(dims[spec.name], spec) for spec in st.CATEGORY_DIMS])
    added = number_within_groups(seen.join(known, ["dim", "label"], "left_anti"), "dim", "label", "number")
    tops = union_all([dims[spec.name].agg(F.lit(spec.name).alias("dim"), F.greatest(F.max(spec.key), F.lit(0)).alias("top")) for spec in st.CATEGORY_DIMS])
    top = dict(map(tuple, tops.collect()))
    return {spec.name: dims[spec.name].unionByName(added.where(F.col("dim") == spec.name).select(
        (F.col("number") + top[spec.name]).cast("int").alias(spec.key), F.col("label").alias(spec.column)))
        for spec in st.CATEGORY_DIMS}


def apply_incident_batch(wh: Warehouse, batch_raw: DataFrame, load_time: str | None = None) -> DataFrame:
    """Bring silver incidents, dimensions and fact up to date with a batch; return the stored fact.

    No member changes its key: dates and labels first seen in the batch are added, and those
    that no incident uses any more stay.  Fact rows of other incidents are carried over.
    Everything is published by one commit, so readers see the old warehouse until all is in,
    and applying the batch again changes nothing.
    """
    star = wh.star()
    silver, cleaned = _write_merged(wh, batch_raw, load_time)
    write = wh.begin("platinum")
    grown = {"DimDate": grown_date_dimension(star["DimDate"], cleaned), **grown_category_dimensions(star, cleaned)}
    dims = star | run_concurrently({name: (lambda name=name: write.write(name, grown[name])) for name in grown})
    fact = write.write("FactIncidents", upsert_by_key(star["FactIncidents"], st.fact_incidents(cleaned, dims), ["IncidentId"]),
                       sort_within=["DateKey"])
    replace_tables(silver, write)
    return fact
