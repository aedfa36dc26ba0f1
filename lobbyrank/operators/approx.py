"""Approximate answers with stated error bounds.

* Distinct accounts per bucket: HyperLogLog++ sketches (``approx_count_distinct``), merged
  inside each task before the shuffle.
* Latency quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank error is
  ``1 / accuracy``; the returned values are values of the data.
* Frequent accounts: a frequent-items sketch (``approx_top_k_accumulate``) tracking many more
  items than are reported, built per task and merged.
* Walk scores: the walk with buckets of little mass dropped, so that the total dropped mass, which
  bounds the L1 error of all estimates, stays within ``budget``; estimates never exceed the exact
  scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.operators.walk import QueueGraph


def distinct_accounts_per_bucket(membership_with_accounts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(kind, bucket, distinct_accounts) from (kind, bucket, game_id) rows."""
    return membership_with_accounts.groupBy("kind", "bucket").agg(
        F.approx_count_distinct("game_id", rsd=rsd).cast("bigint").alias("distinct_accounts"))


def latency_quantiles(queue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(league_index, entries, p50, p90, p99) per league text."""
    lat = F.col("action_latency").cast("double")
    return queue.groupBy("league_index").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("league_index", "entries", F.col("_q")[0].alias("p50"),
             F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def frequent_accounts(queue: DataFrame, report: int = 200, tracked: int = 65536) -> DataFrame:
    """(game_id, entries) estimates for the ``report`` most frequent accounts, from a
    frequent-items sketch tracking ``tracked`` items.  Sketches are built inside each task and
    merged, so no count per account is ever materialised; the estimate error is a few times
    ``N / tracked``."""
    sketch = queue.agg(F.expr(f"approx_top_k_accumulate(game_id, {int(tracked)})").alias("s"))
    top = sketch.select(F.inline(F.expr(f"approx_top_k_estimate(s, {int(report)})")))
    return top.select(F.col("item").alias("game_id"), F.col("count").cast("bigint").alias("entries"))


def pruned_walk(graph: QueueGraph, seeds: DataFrame, budget: float) -> DataFrame:
    """The walk of :meth:`QueueGraph.walk` without buckets of little mass: after every product, those
    below an equal share of ``budget`` are dropped.  Returns (seed, kind, key, score) like the exact
    walk."""
    steps = graph.config.iterations
    buckets = graph.products.select("kind", "key").distinct().count()
    floor = float(budget) / (2 * steps * max(buckets, 1))
    state = graph.start(seeds.join(graph.membership(), "cls"), steps)
    for _ in range((steps - 1) // 2):
        # Buckets where the restart enters stay, as they carry it on.
        state = graph.step(state).where(
            (F.greatest("held", "score") >= F.lit(floor)) | (F.col("restart") > 0))
    return graph.scores(state)
