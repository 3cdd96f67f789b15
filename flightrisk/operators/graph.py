"""Connected components of incidents linked through shared group values.

Incidents and the groups they belong to form a bipartite graph.  Components
are found by minimum-label propagation: each round, every group takes the
smallest label among its incidents, then every incident the smallest label
among its groups, and finally the label of its label (pointer jumping, so a
long chain shortens geometrically instead of by one hop per round).  The steps
are aggregations and key joins (combined map-side, so a hot group never
gathers its members in one task) and no pairs are ever enumerated.  Labels are
checkpointed every round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.session import ensure_checkpoint_dir


def min_label_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """(node, label) where label is the smallest node id in the node's component.

    ``edges`` has one row per (node, group) membership; nodes without edges are
    not returned (they are their own component).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        group_min = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = edges.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("pl"))
        stepped = labels.join(proposed, "n", "left").select(
            "n", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"))
        parents = stepped.select(F.col("n").alias("_p"), F.col("label").alias("_pl"))
        updated = stepped.join(parents, stepped["label"] == parents["_p"], "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"),
            "old").checkpoint()
        changed = updated.where(F.col("label") < F.col("old")).limit(1).count()
        labels = updated.drop("old")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), "label")
