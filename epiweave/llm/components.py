"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of ``edges`` (a, b); the component is its smallest node.

    Each round gives a node the smallest label around it, then the label of that label, so long
    chains shrink by a factor per round. Labels are aggregated before the shuffle, so a node with
    very many neighbours is no problem, and every round is checkpointed.
    """
    both = cut_lineage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        next_labels = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("far"))
        moved = cut_lineage(next_labels.join(jump, "to", "left")
                            .select("node", F.col("component").alias("old"), F.least("to", F.coalesce("far", "to")).alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
