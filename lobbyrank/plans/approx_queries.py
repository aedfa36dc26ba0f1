"""Approximate queries: distinct accounts per bucket, latency quantiles, frequent accounts, and
walk scores and top matches with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.operators import approx
from lobbyrank.functions.columns import feature_value
from lobbyrank.operators.features import bucketize, check_priorities
from lobbyrank.operators.graph import bucket_membership
from lobbyrank.operators.queue import best_candidate
from lobbyrank.operators.walk import QueueGraph
from lobbyrank.plans.tables import match_config, player_queue

HEAD = 0
WALK_BUDGET = 0.004


def approx_bucket_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per feature bucket (HyperLogLog++, about 0.5% standard error)."""
    config = match_config(spark, folder)
    queue = player_queue(spark, folder)
    feats = queue.select("priority", "game_id", *[
        feature_value(F.col(a.column), a.column, a.missing_token).alias(a.kind)
        for a in config.attributes])
    m = bucket_membership(bucketize(feats, config), config, carry=["game_id"])
    return approx.distinct_accounts_per_bucket(m)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated p50, p90 and p99 action latency per league, to choose the ping bucket width."""
    return approx.latency_quantiles(player_queue(spark, folder))


def frequent_queuers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding a large share of the queue, from a mergeable frequent-items sketch:
    every account with 1% of the entries or more, none with less than 0.5%, counts within 0.1%
    of the queue size.  At most 133 accounts can reach the 0.75% cut, so 200 reported items
    hold all of them."""
    queue = player_queue(spark, folder)
    n = queue.count()
    est = approx.frequent_accounts(queue)
    return est.where(F.col("entries") >= F.lit(0.0075 * n))


def _head_graph(spark: SparkSession, folder: str) -> QueueGraph:
    queue = player_queue(spark, folder)
    check_priorities(queue, HEAD)
    return QueueGraph.build(queue, match_config(spark, folder))


def approx_walk_scores(spark: SparkSession, folder: str, budget: float = WALK_BUDGET) -> DataFrame:
    """Every node's 10-step walk score from the head, with total absolute error at most
    ``budget``."""
    graph = _head_graph(spark, folder)
    state = approx.pruned_walk(graph, graph.head_seed(HEAD), budget)
    return graph.node_scores(state, HEAD)


def approx_top_k_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """k good matches for the head from the pruned walk.  The error budget starts at 0.2% of the
    average score and shrinks until it is below 0.4% of the k-th estimate, which keeps every
    returned entry within 1% of its exact score and above 99% of the exact k-th best."""
    graph = _head_graph(spark, folder)
    n = graph.size()
    budget = 0.002 / max(n, 1)
    for _ in range(6):
        state = approx.pruned_walk(graph, graph.head_seed(HEAD), budget)
        best = best_candidate(graph, state, HEAD, n, k)
        kth = best[-1][1] if best else 0.0
        if not best or budget <= 0.004 * (kth - budget):
            break
        budget = 0.002 * max(kth, 1e-300)
    else:
        best = best_candidate(graph, graph.walk(graph.head_seed(HEAD)), HEAD, n, k)
    rows = [(rank, priority, score) for rank, (priority, score, _) in enumerate(best, 1)]
    return spark.createDataFrame(rows, "rank int, priority long, score double")
