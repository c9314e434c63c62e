"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` the table ``(node, component)``, where
    ``component`` is the smallest node that can be reached.

    In each step every node takes the smallest label among itself and its
    neighbours, then the label of that label, so labels travel twice as far
    from step to step. Steps end when no label changes.
    """
    both = stored(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        nearest = near.agg(F.min("component").alias("near"))
        stepped = labels.join(nearest, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = stepped.join(onward, "label", "left").select(
            "node", "old", F.least("label", "next").alias("component")
        )
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
