"""Connected components of an edge table, as repeated joins over saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the smallest node reached.

    Each round, a node looks at the grandparents of its neighbours and hooks
    itself and its parent below the smallest one; pointers then skip a level.
    The rounds end when no pointer changes. Nothing is gathered on the
    driver but one flag per round. A null end makes an edge void.
    """
    edges = edges.where("a != b").select("a", "b")
    both = save_table(edges.union(edges.select("b", "a")).distinct(), "edges")
    parents = save_table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("parent")), "parents")
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        jumped = save_table(parents.join(up, "parent").select("node", "parent", "grand"), "jumped")
        near = (both.join(jumped.select(F.col("node").alias("b"), F.col("grand").alias("seen")), "b")
                .groupBy("a").agg(F.min("seen").alias("seen"))
                .join(jumped.select(F.col("node").alias("a"), "parent"), "a"))
        hooks = near.select(F.explode(F.array("a", "parent")).alias("node"), F.col("seen").alias("to"))
        moved = hooks.union(jumped.select("node", "grand")).groupBy("node").agg(F.min("to").alias("parent"))
        latest = save_table(moved, "parents")
        if latest.join(parents, ["node", "parent"], "left_anti").isEmpty():
            return latest.select("node", F.col("parent").alias("root"))
        parents = latest
