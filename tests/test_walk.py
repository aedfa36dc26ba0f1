"""The walk on small invented queues: exact fixture values, laws, and agreement with a dense
brute-force walk and with the explicit-matrix walk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.operators.features import check_priorities, queue_buckets
from lobbyrank.operators.graph import transition_matrix
from lobbyrank.operators.walk import QueueGraph, converged_walk, explicit_walk

from conftest import SIX_PLAYERS, brute_force_walk, queue_frame

CFG = MatchConfig()


def scores(spark, rows, steps=10, target=0):
    q = queue_frame(spark, rows)
    g = QueueGraph.build(q, CFG)
    ns = g.node_scores(g.walk(g.head_seed(target), steps=steps), target).collect()
    return {f"{r.kind}{r.key}": r.score for r in ns}, g


def test_six_player_scores_at_steps_2_and_10(spark):
    s2, _ = scores(spark, SIX_PLAYERS, steps=2)
    assert s2["player0"] == pytest.approx(0.424)
    assert s2["player1"] == pytest.approx(0.224)
    assert s2["player2"] == pytest.approx(0.096)
    assert s2["player3"] == pytest.approx(0.096)
    assert "player4" not in s2 and "player5" not in s2
    s10, _ = scores(spark, SIX_PLAYERS)
    expected = {0: 0.313403372110, 1: 0.113403372110, 2: 0.071042519925, 3: 0.069249522598,
                5: 0.036178627658}
    for p, v in expected.items():
        assert s10[f"player{p}"] == pytest.approx(v, abs=1e-12)
    assert "player4" not in s10
    assert sum(s10.values()) == pytest.approx(1.0)
    assert sum(v for k, v in s10.items() if k.startswith("player")) == pytest.approx(0.6032774144)


def test_step_one(spark):
    s1, _ = scores(spark, SIX_PLAYERS, steps=1)
    assert s1 == pytest.approx({"player0": 0.2, "mmr5": 0.36, "ping2": 0.36, "hrs6": 0.08})


def test_matches_brute_force_on_odd_rows(spark):
    # invented rows with negative latency, halves, nulls and huge hours
    rows = [("2", "37.5", '"?"'), ("2", "-62.5", None), ("8", "12.5", "1000000"),
            ("2", "12.4", "249.99"), ("7", "37.5", "250"), ("2", "37.5", '"?"'),
            ("8", "200", "0"), ("1", "0", "750.0"), ("2", "62.5", "500")]
    got, _ = scores(spark, rows)
    want = brute_force_walk([(i,) + r for i, r in enumerate(rows)])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-15)


def test_player_mass_follows_recurrence(spark):
    m = 1.0
    for k in range(1, 11):
        m = 1.0 - 0.8 * m
        got, _ = scores(spark, SIX_PLAYERS, steps=k)
        assert sum(v for n, v in got.items() if n.startswith("player")) == pytest.approx(m)


def test_explicit_matrix_walk_equals_class_walk(spark, six_players):
    matrix = transition_matrix(queue_buckets(six_players, CFG), CFG, target=0)
    sums = matrix.groupBy("src").agg(F.sum("weight").alias("w")).collect()
    assert all(r.w == pytest.approx(1.0) for r in sums)
    explicit = {r.node: r.score for r in explicit_walk(matrix, "player0").collect()}
    compressed, _ = scores(spark, SIX_PLAYERS)
    assert set(explicit) == set(compressed)
    for k, v in compressed.items():
        assert explicit[k] == pytest.approx(v, rel=1e-12)


def test_converged_walk_solves_the_stationary_equation(spark, six_players):
    g = QueueGraph.build(six_players, CFG)
    state = converged_walk(g, g.head_seed(0))
    got = {f"{r.kind}{r.key}": r.score for r in g.node_scores(state, 0).collect()}
    want = brute_force_walk([(i,) + r for i, r in enumerate(SIX_PLAYERS)], steps=400)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-7)
    players = sum(v for n, v in got.items() if n.startswith("player"))
    assert players == pytest.approx(5 / 9, rel=1e-8)


def test_rejects_missing_head_and_repeated_priorities(spark):
    q = queue_frame(spark, [(1, "5", "40", "0"), (2, "5", "40", "0")])
    with pytest.raises(ValueError):
        check_priorities(q, 0)
    q = queue_frame(spark, [(0, "5", "40", "0"), (0, "4", "40", "0")])
    with pytest.raises(ValueError):
        check_priorities(q, 0)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(str(1 + i % 8), str(10 + 7 * i % 130), str(100 * (i % 13))) for i in range(200)]
    q = queue_frame(spark, rows)
    a = QueueGraph.build(q.repartition(1), CFG)
    b = QueueGraph.build(q.repartition(13), CFG)
    sa = {(r.kind, r.key): r.score for r in a.node_scores(a.walk(a.head_seed(0)), 0).collect()}
    sb = {(r.kind, r.key): r.score for r in b.node_scores(b.walk(b.head_seed(0)), 0).collect()}
    assert sa.keys() == sb.keys()
    assert all(sa[k] == pytest.approx(sb[k], rel=1e-12) for k in sa)
