"""Connected components of a graph given as a table of links, and the roots of its trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.session import store_step


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with links (a, b): one row per linked node with its
    ``component``, the smallest node it is connected to.  No links give an empty table.

    Each round every node joins the member of its neighbourhood (itself included) with the lowest
    random rank, and the graph is contracted.  A constant share of the nodes goes in each round, on
    chains too, and no node's neighbours are ever gathered in one place."""
    edges = store_step(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"))
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.struct(F.xxhash64("b", F.lit(len(steps))).alias("at"), "b")
        both = edges.select(F.expr("explode(array(array(a, b), array(b, a), array(a, a), array(b, b)))")
                            .alias("x")).select(F.col("x")[0].alias("a"), F.col("x")[1].alias("b"))
        step = store_step(both.groupBy("a").agg(F.min(rank)["b"].alias("to")))
        steps.append(step)
        edges = store_step(
            edges.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[0].toDF("node", "root")
    for step in steps[1:]:
        roots = roots.join(step.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    roots = store_step(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def forest_roots(links: DataFrame) -> DataFrame:
    """The root above every node of a forest: (node, root), without the roots themselves.  ``links``
    holds one row (parent, node) for every node that has a parent.  Each round looks four times as
    far up as the one before."""
    above = links.toDF("root", "node").select("node", "root")
    moved = True
    while moved:
        for _ in range(2):
            above = above.select("node", "root").join(
                above.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left"
            ).select("node", F.coalesce("next", "root").alias("root"),
                     F.col("next").isNotNull().alias("moved"))
        above = store_step(above)
        moved = not above.where("moved").isEmpty()
    return above.select("node", "root")
