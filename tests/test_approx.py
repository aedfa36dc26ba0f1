"""Approximate queries stay within their stated bounds on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lobbyrank.plans import approx_queries as Q
from lobbyrank.plans import graph_queries, walk_queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_walk_estimates(spark, folder):
    est = {(r.kind, r.key): r.score for r in Q.approx_walk_scores(spark, folder).collect()}
    exact = {(r.kind, r.key): r.score for r in walk_queries.walk_scores(spark, folder).collect()}
    keys = set(est) | set(exact)
    assert sum(abs(est.get(k, 0) - exact.get(k, 0)) for k in keys) <= 0.02
    assert max(abs(est.get(k, 0) - exact.get(k, 0)) for k in keys) <= 0.005
    assert min(est.values()) >= 0


def test_top_k_estimates(spark, folder):
    exact = walk_queries.head_similarity(spark, folder).collect()
    score = {r.priority: r.score for r in exact}
    kth = sorted(exact, key=lambda r: r["rank"])[9].score
    got = Q.approx_top_k_matches(spark, folder).collect()
    assert len(got) == 10 and len({r.priority for r in got}) == 10
    for r in got:
        assert r.priority != 0 and score[r.priority] >= 0.99 * kth
        assert abs(r.score - score[r.priority]) <= 0.01 * score[r.priority]


def test_distinct_accounts(spark, folder):
    q = spark.read.parquet(os.path.join(folder, "player_queue.parquet"))
    est = {(r.kind, r.bucket): r.distinct_accounts for r in Q.approx_bucket_players(spark, folder).collect()}
    b = graph_queries.bucket_membership(spark, folder).join(q.select("priority", "game_id"), "priority")
    exact = {(r.kind, r.bucket): r.n for r in
             b.groupBy("kind", "bucket").agg(F.countDistinct("game_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_frequent_accounts(spark, folder):
    q = spark.read.parquet(os.path.join(folder, "player_queue.parquet"))
    n = q.count()
    exact = {r.game_id: r["count"] for r in q.groupBy("game_id").count().collect()}
    got = {r.game_id: r.entries for r in Q.frequent_queuers_approx(spark, folder).collect()}
    assert all(g in got for g, c in exact.items() if c >= 0.01 * n)
    assert all(exact[g] >= 0.005 * n and abs(got[g] - exact[g]) <= 0.001 * n for g in got)


def test_latency_quantiles(spark, folder):
    q = spark.read.parquet(os.path.join(folder, "player_queue.parquet"))
    values = {}
    for r in q.select("league_index", F.col("action_latency").cast("double").alias("v")).collect():
        values.setdefault(r.league_index, []).append(r.v)
    for r in Q.approx_latency_quantiles(spark, folder).collect():
        vals = sorted(values[r.league_index])
        n = len(vals)
        assert r.entries == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n
