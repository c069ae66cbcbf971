"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges(a, b)` (longs) with the smallest node it can reach.

    Returns one row (node, root) per node that has an edge to another. Each pass hooks every node
    onto the smallest root seen across its edges and then halves the paths to the roots, so the
    number of passes grows with the logarithm of the longest path. Minima are combined before each
    shuffle, so a node with very many edges never gathers in one task.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialise(both.where("a <> b").distinct(), "components-links")
    roots = materialise(
        links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("root")), "components-roots")
    while True:
        # The smallest root among the neighbours of each node, offered to the node and its root.
        near = (
            links.join(roots.select(F.col("node").alias("b"), F.col("root").alias("offer")), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        )
        offered = roots.join(near, "node", "left").select("node", "root", F.least("root", "offer").alias("offer"))
        hooks = (
            offered.select(F.col("root").alias("node"), "offer")
            .union(offered.select("node", "offer"))
            .groupBy("node").agg(F.min("offer").alias("hook"))
        )
        hooked = materialise(hooks.select("node", F.least("node", "hook").alias("root")), "components-hooks")
        jumped = hooked.join(
            hooked.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left"
        ).select("node", F.least("root", "next").alias("root"))
        after = materialise(
            jumped.join(roots.select("node", F.col("root").alias("before")), "node")
            .select("node", "root", (F.col("root") != F.col("before")).alias("moved")), "components-roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
