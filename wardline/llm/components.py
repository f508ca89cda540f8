"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node that links lead to.

    ``links`` has columns a and b. Every step takes the smallest label among a
    node and its neighbours and then the label of that label, so labels spread
    faster than one link per step. Only a count of changes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(near, labels.node == near.a).select(
            "node", "component", F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        moved = stored(nearer.join(ahead, "next").select("node", "component", F.least("next", "ahead").alias("next")))
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.filter("next <> component").isEmpty():
            return labels
