"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is the smallest node reachable.  Every round links each
    node to the smallest node it has seen and hands its larger neighbours on
    to that one, so long chains halve; only links travel, and rounds end when
    every node points at its component.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()
    edges = scratch.store(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours move to the smallest node of the neighbourhood ...
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "root as b")
        large = scratch.store(large.where("a <> b").distinct())
        # ... and then each node's smaller neighbours, with the node, to the smallest of them.
        small_root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(small_root, "a")
        moved = small.selectExpr("b as a", "root as b").where("a <> b")
        after = moved.union(small_root.selectExpr("a", "root as b")).distinct()
        after = scratch.store(after)
        # A forest of stars has no node that is both a root and a leaf, and one root for each leaf.
        roots = after.select(F.col("b").alias("a")).distinct()
        open_ends = after.join(roots, "a", "left_semi").limit(1).count()
        if not open_ends and after.groupBy("a").count().where("count > 1").limit(1).count() == 0:
            return after.selectExpr("a as node", "b as component").union(
                roots.selectExpr("a as node", "a as component")
            )
        edges = after
