"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from metricforge.llm.session import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); the component is its smallest node.

    In each pass a node takes the smallest label of its neighbours, and then the label of that label,
    so long chains shrink to half or less.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        target = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = saved(lower.join(target, "component").select("node", "old", F.col("next").alias("component")))
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
