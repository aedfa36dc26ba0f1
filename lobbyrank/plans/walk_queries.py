"""Queries that score the queue by the random walk with restart: node scores, their trace,
ranked similarity to the head, best and top-k matches, the stationary solution, many targets
at once and a full best-match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbyrank.operators.features import check_priorities, queue_buckets
from lobbyrank.operators.graph import CLASS, PLAYER
from lobbyrank.operators.queue import best_candidate, candidate_scores
from lobbyrank.operators.ranking import (
    answer_requests,
    class_members,
    rank_all,
    seed_top_candidates,
    top_matches,
)
from lobbyrank.operators.walk import QueueGraph, converged_walk
from lobbyrank.plans.tables import match_config, player_queue, table

HEAD = 0


def _head_graph(spark: SparkSession, folder: str) -> QueueGraph:
    queue = player_queue(spark, folder)
    check_priorities(queue, HEAD)
    return QueueGraph.build(queue, match_config(spark, folder))


def walk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every reached node's score after the 10-step walk from the head."""
    graph = _head_graph(spark, folder)
    return graph.node_scores(graph.walk(graph.head_seed(HEAD)), HEAD)


def walk_score_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every reached node's score after each step, to follow the walk's oscillation."""
    graph = _head_graph(spark, folder)
    restart = 1.0 - graph.config.beta
    trace = graph.trace(graph.head_seed(HEAD))
    buckets = trace.where(F.col("kind") != F.lit(CLASS)).select(
        "step", "kind", "key", "score")
    cs = trace.where(F.col("kind") == F.lit(CLASS)).select(
        "step", F.col("key").alias("cls"), "score")
    steps = trace.sparkSession.range(1, graph.config.iterations + 1).select(
        F.col("id").cast("int").alias("step"))
    members = graph.entries.join(cs, "cls").select(
        "step", F.lit(PLAYER).alias("kind"), F.col("priority").alias("key"), "score")
    # the head holds its class score plus the restart mass at every step
    others = members.where(F.col("key") != HEAD)
    head_class = members.where(F.col("key") == HEAD).select("step", F.col("score").alias("_s"))
    head = steps.join(head_class, "step", "left").select(
        "step", F.lit(PLAYER).alias("kind"), F.lit(HEAD).cast("bigint").alias("key"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(restart)).alias("score"))
    return others.unionByName(head).unionByName(buckets).where(F.col("score") > 0)


def head_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every other reached entry's similarity to the head, ranked."""
    graph = _head_graph(spark, folder)
    n = graph.size()
    scores = graph.walk(graph.head_seed(HEAD))
    return rank_all(candidate_scores(graph, scores, HEAD), n)


def top_k_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best matches for the head in rank order."""
    graph = _head_graph(spark, folder)
    n = graph.size()
    scores = graph.walk(graph.head_seed(HEAD))
    cand = seed_top_candidates(graph, scores, n, k).where(F.col("priority") != HEAD)
    return top_matches(cand.select("priority", "score"), n, k)


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    """The single best match for the head; no row when nothing else is reached."""
    graph = _head_graph(spark, folder)
    n = graph.size()
    scores = graph.walk(graph.head_seed(HEAD))
    best = best_candidate(graph, scores, HEAD, n, k=1)
    rows = [(HEAD, p, s) for p, s, _ in best]
    return spark.createDataFrame(rows, "head_priority long, match_priority long, score double")


def converged_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity to the head by the walk's stationary solution, ranked."""
    graph = _head_graph(spark, folder)
    n = graph.size()
    scores = converged_walk(graph, graph.head_seed(HEAD))
    return rank_all(candidate_scores(graph, scores, HEAD), n)


def _requests(spark: SparkSession, folder: str, graph: QueueGraph) -> DataFrame:
    """(request_id, seed, target, k): each request's target entry with its class as the seed;
    requests for an absent entry have no row.  k is top_k, or 1 if null or below 1."""
    req = table(spark, folder, "match_requests")
    k = F.when(F.col("top_k").isNull() | (F.col("top_k") < 1), F.lit(1)).otherwise(F.col("top_k"))
    return req.join(graph.entries, "priority").select(
        "request_id", F.col("cls").alias("seed"), F.col("priority").alias("target"),
        k.alias("k"))


def multi_target_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Top matches for many requested entries at once, one walk per distinct target class."""
    queue = player_queue(spark, folder)
    check_priorities(queue, None)
    graph = QueueGraph.build(queue, match_config(spark, folder))
    return answer_requests(graph, _requests(spark, folder, graph))


def all_best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry's best match by a walk restarting at that entry.

    One walk runs per bucket; summed over a class's buckets, they score the other classes for all its
    entries.  Each class keeps its two best candidates, and an entry takes the first that is not itself.
    """
    queue = player_queue(spark, folder)
    check_priorities(queue, None)
    graph = QueueGraph.build(queue, match_config(spark, folder))
    n = graph.size()
    seeds = graph.classes.select(F.col("cls").alias("seed"), "cls")
    scores = graph.target_scores(seeds)
    cand = seed_top_candidates(graph, scores, n, 1, members=class_members(graph, 2))
    w = Window.partitionBy("seed").orderBy(F.desc("_key"), F.asc("priority"))
    top2 = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    # one row per class: its best and second-best candidate
    pairs = top2.groupBy(F.col("seed").alias("cls")).agg(
        F.min_by(F.struct("priority", "score"), "_r").alias("first"),
        F.max_by(F.struct("priority", "score"), "_r").alias("second"),
        F.count(F.lit(1)).alias("_n"))
    own = F.col("first.priority") == F.col("priority")
    pick = F.when(~own, F.col("first")).when(F.col("_n") > 1, F.col("second"))
    return (
        graph.entries.join(graph.small(pairs), "cls")
        .select("priority", pick.alias("m"))
        .where(F.col("m").isNotNull())
        .select("priority", F.col("m.priority").alias("match_priority"),
                F.col("m.score").alias("score"))
    )


def match_quality_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, how close entries are to their best matches: (league, entries, matched, same_league,
    same_ping, same_hours, mean_ping_gap)."""
    config = match_config(spark, folder)
    entries = queue_buckets(player_queue(spark, folder), config, keep_values=True).select(
        "priority", "ping", *config.bucket_columns())
    matches = all_best_matches(spark, folder).select("priority", "match_priority")
    partner = entries.select(*(F.col(c).alias(f"match_{c}") for c in entries.columns))
    found = entries.join(matches.join(partner, "match_priority"), "priority", "left")
    same = lambda c: F.count_if(F.col(c) == F.col(f"match_{c}"))
    return found.groupBy(F.col("mmr_bucket").alias("league")).agg(
        F.count("*").alias("entries"), F.count("match_priority").alias("matched"),
        same("mmr_bucket").alias("same_league"), same("ping_bucket").alias("same_ping"),
        same("hrs_bucket").alias("same_hours"),
        F.avg(F.abs(F.col("ping") - F.col("match_ping"))).alias("mean_ping_gap"))
