"""Opponents for players that queue together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyrank.operators.ranking import seed_top_candidates
from lobbyrank.operators.walk import QueueGraph


def match_parties(graph: QueueGraph, parties: DataFrame) -> DataFrame:
    """As many opponents for each party as it has members, best first: (party_id, rank, priority, score).

    ``parties`` holds (party_id, priority), one row for each member; repeated rows and priorities that
    are not in the queue are ignored.  A party's walk restarts at all its members alike, so its scores are
    the means of its members' own walks, and the walks between buckets serve all parties.  Members are no
    opponents of their own party, but may be those of another.  Equal scores go to the lower priority."""
    members = parties.select("party_id", "priority").distinct().join(graph.entries, "priority").select(
        F.col("party_id").alias("seed"), "priority", "cls")
    sizes = members.groupBy("seed").agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).collect()[0][0]
    if largest is None:
        return parties.select("party_id", F.lit(1).alias("rank"), F.col("priority").cast("bigint"),
                              F.lit(0.0).alias("score")).limit(0)
    scores = graph.target_scores(members.select("seed", "cls")).join(sizes, "seed").withColumn(
        "score", F.col("score") / F.col("size")).drop("size")
    # The best 2 * size entries hold enough opponents even if all members are among them.
    limits = sizes.select("seed", (2 * F.col("size") - 1).alias("k"))
    found = seed_top_candidates(graph, scores, graph.size(), 2 * largest - 1, limits=limits)
    best = Window.partitionBy("seed").orderBy(F.desc("_key"), "priority")
    return found.join(members, ["seed", "priority"], "left_anti").withColumn(
        "rank", F.row_number().over(best)).join(sizes, "seed").where("rank <= size").select(
        F.col("seed").alias("party_id"), "rank", "priority", "score")
