"""Ranking of walk scores: best match, top k, a full ranking and many targets at once.

Scores are compared by ``round(score * N, 9)`` (N entries), and equal values go to the lower
priority, the entry that has waited longer.  Members of one class share a score, so per-target
work is done on classes and only the few members that can still make the cut are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyrank.functions.columns import rank_key
from lobbyrank.operators.graph import CLASS
from lobbyrank.operators.numbering import dense_number
from lobbyrank.operators.walk import QueueGraph


def top_matches(candidates: DataFrame, n: int, k: int) -> DataFrame:
    """The ``k`` best of (priority, score) rows as (rank, priority, score), rank 1 first.
    A bounded top-k: each task keeps its own k best before one small merge."""
    best = (
        candidates.withColumn("_key", rank_key(F.col("score"), n))
        .orderBy(F.desc("_key"), F.asc("priority"))
        .limit(int(k))
    )
    w = Window.orderBy(F.desc("_key"), F.asc("priority"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "priority", "score")


def rank_all(candidates: DataFrame, n: int) -> DataFrame:
    """Every (priority, score) row with its rank (bigint, 1 = best) by score descending and
    priority ascending, numbered by range partitions rather than one global window."""
    keyed = candidates.withColumn("_key", rank_key(F.col("score"), n))
    return dense_number(keyed, [F.desc("_key"), F.asc("priority")], "_pos").select(
        "priority", "score", (F.col("_pos") + 1).alias("rank"))


def class_members(graph: QueueGraph, per_class: int) -> DataFrame:
    """(cls, priority, member_rank): the ``per_class`` lowest priorities of every class.  The
    per-class limit is applied inside each task before the shuffle, so a huge class sends at most
    ``per_class`` rows per task."""
    w = Window.partitionBy("cls").orderBy("priority")
    return (
        graph.entries.withColumn("member_rank", F.row_number().over(w))
        .where(F.col("member_rank") <= int(per_class))
    )


def seed_top_candidates(graph: QueueGraph, class_scores: DataFrame, n: int, k: int,
                        members: DataFrame | None = None, limits: DataFrame | None = None) -> DataFrame:
    """Per seed, the candidates that can appear among its ``k`` best once the seed's own target
    is excluded: (seed, cls, priority, score, _key).  ``members`` (cls, priority) overrides the class
    members, for example with already removed entries taken out.  ``limits`` (seed, k) gives seeds a ``k``
    of their own, up to the one given for all.

    Classes are ranked per seed; a class is kept when fewer than ``k + 1`` members lie in
    strictly better classes, and from each kept class only its ``k + 1`` lowest priorities.
    Ties at the cut keep every tied class, so the result is exact.
    """
    cs = class_scores.where(F.col("kind") == F.lit(CLASS)).select(
        "seed", F.col("key").alias("cls"), "score")
    cs = cs.withColumn("_keep", F.lit(int(k) + 1)) if limits is None else cs.join(
        limits.select("seed", (F.col("k") + 1).alias("_keep")), "seed")
    sizes = graph.classes.select("cls", "players")
    ranked = cs.join(sizes, "cls").withColumn("_key", rank_key(F.col("score"), n)).withColumn(
        "_avail", F.least(F.col("players"), F.col("_keep")))
    by_key = Window.partitionBy("seed").orderBy(F.desc("_key")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy("seed", "_key")
    kept = ranked.withColumn(
        "_better", F.sum("_avail").over(by_key) - F.sum("_avail").over(peers)
    ).where(F.col("_better") < F.col("_keep"))
    if members is None:
        members = class_members(graph, int(k) + 1)
    found = kept.join(members, "cls")
    if limits is not None and "member_rank" in members.columns:
        found = found.where(F.col("member_rank") <= F.col("_keep"))
    return found.select("seed", "cls", "priority", "score", "_key")


def multi_target_top(graph: QueueGraph, class_scores: DataFrame, requests: DataFrame,
                     n: int, k_max: int) -> DataFrame:
    """Top matches for many requests: ``requests`` holds (request_id, seed, target, k) where
    ``seed`` names the walk of the target's class.  Returns (request_id, rank, priority, score)
    for ranks 1..min(k, candidates).  Distinct (seed, target, k) triples are answered once and
    joined back, so a target requested many times does not multiply the ranking work."""
    limits = requests.groupBy("seed").agg(F.max("k").alias("k"))
    cand = seed_top_candidates(graph, class_scores, n, k_max, limits=limits)
    asks = requests.select("seed", "target", "k").distinct()
    w = Window.partitionBy("seed", "target", "k").orderBy(F.desc("_key"), F.asc("priority"))
    answers = (
        asks.join(cand, "seed")
        .where(F.col("priority") != F.col("target"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.col("k"))
        .select("seed", "target", "k", F.col("rank").cast("int").alias("rank"), "priority", "score")
    )
    return requests.join(answers, ["seed", "target", "k"]).select(
        "request_id", "rank", "priority", "score")


def answer_requests(graph: QueueGraph, requests: DataFrame) -> DataFrame:
    """(request_id, rank, priority, score) for (request_id, seed, target, k) requests."""
    n = graph.size()
    k_max = requests.agg(F.max("k")).collect()[0][0]
    if k_max is None:
        return requests.sparkSession.createDataFrame(
            [], "request_id long, rank int, priority long, score double")
    seeds = requests.select("seed").distinct().withColumn("cls", F.col("seed"))
    scores = graph.target_scores(seeds)
    return multi_target_top(graph, scores, requests, n, int(k_max))
