"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.stages import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round, a node takes the smallest root among its neighbours and then
    its root's own root, which halves long chains. Rounds end when no root
    changes. Only a count of changes reaches the driver.
    """
    edges = materialise(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = materialise(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        heard = (
            edges.join(roots.toDF("b", "heard"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("heard").alias("heard"))
        )
        nearer = roots.join(heard, "node").select("node", F.col("root").alias("before"), F.least("root", "heard").alias("via"))
        step = materialise(
            nearer.join(roots.toDF("via", "beyond"), "via").select("node", "before", F.least("via", "beyond").alias("root"))
        )
        roots = step.select("node", "root")
        if step.where("root <> before").isEmpty():
            return roots
