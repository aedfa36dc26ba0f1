"""Pairing the whole queue, lobbies, rounds through text files and match quality, against plain loops
over all entries of queues made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import RECORD_FIELDS
from lobbyrank.operators.features import queue_buckets
from lobbyrank.operators.graph import index_nodes
from lobbyrank.operators.pairing import pair_queue
from lobbyrank.operators.prepare import replicate_block
from lobbyrank.operators.rounds import fill_lobbies
from lobbyrank.plans.walk_queries import match_quality_by_league

from conftest import SIX_PLAYERS, brute_force_walk, queue_frame

RNG = random.Random(1)
QUEUES = {
    "six players": SIX_PLAYERS,
    "equal players": [("5", "40", "0")] * 7,
    "a ring of ties": [(str(1 + i // 2 % 3), str(25 * ((i + 1) // 2 % 3)), str(500 * (i + 5))) for i in range(6)],
    "many partners tie": [("1", "0", "0")] * 5 + [("1", "0", str(5000 * i)) for i in range(1, 8)],
    "mixed": [(str(RNG.randint(1, 3)), str(25 * RNG.randint(0, 2)), str(500 * RNG.choice([0, 0, 1, 30 + i])))
              for i in range(45)],
    "strangers": [("1", "0", "0"), ("2", "100", "5000")],
}


def near(score: float | None):
    return None if score is None else pytest.approx(score, rel=1e-9)


def with_gaps(rows: list) -> list:
    return [(3 * i + 1, *r) for i, r in enumerate(rows)]


def similarities(rows: list) -> dict:
    found = {}
    for p, *_ in rows:
        scores = brute_force_walk(rows, target=p)
        found |= {(p, q): scores[f"player{q}"] for q, *_ in rows if q != p and scores.get(f"player{q}", 0) > 0}
    return found


@pytest.mark.parametrize("name,tied", [*((n, 5_000) for n in QUEUES), ("many partners tie", 2)])
def test_pairs_equal_the_greedy_loop(spark, name, tied):
    rows = with_gaps(QUEUES[name])
    want = {p: (None, None) for p, *_ in rows}
    order = sorted(((p, q), s) for (p, q), s in similarities(rows).items() if p < q)
    for (p, q), s in sorted(order, key=lambda x: -round(x[1] * len(rows), 9)):
        if want[p][0] is None and want[q][0] is None:
            want[p], want[q] = (q, s), (p, s)
    got = {r[0]: r[1:] for r in pair_queue(queue_frame(spark, rows), MatchConfig(), tied).collect()}
    assert {p: x[0] for p, x in got.items()} == {p: x[0] for p, x in want.items()}
    assert all(got[p][1] == near(x[1]) for p, x in want.items())


def groups(rows: list, rounds: int, top: int = 1) -> list:
    """[(round, priority, rank, score)] by walking over what is left."""
    found = []
    for n in range(1, rounds + 1):
        if not rows:
            break
        head = min(p for p, *_ in rows)
        scores = brute_force_walk(rows, target=head)
        best = sorted((-round(scores.get(f"player{p}", 0) * len(rows), 9), p) for p, *_ in rows
                      if p != head and f"player{p}" in scores)[:top]
        group = [head, *(p for _, p in best)]
        found += [(n, p, i, scores[f"player{p}"] if i else None) for i, p in enumerate(group)]
        rows = [r for r in rows if r[0] not in group]
    return found


def close(got: list, want: list) -> bool:
    return [r[:3] for r in got] == [r[:3] for r in want] and all(
        a[3] == near(b[3]) for a, b in zip(got, want))


def test_lobbies(spark, tmp_path):
    rows = with_gaps(QUEUES["mixed"])
    want = groups(rows, 3, top=3)
    got = fill_lobbies(queue_frame(spark, rows), MatchConfig(top=3), 3, str(tmp_path)).collect()
    assert close(sorted((r["round"], r.priority, r["rank"], r.score) for r in got if r["round"]), sorted(want))
    gone = {p for _, p, _, _ in want}
    assert {r.priority: r.new_priority for r in got} == {
        p: None if p in gone else p - sum(g < p for g in gone) for p, *_ in rows}
    assert spark.read.text(f"{tmp_path}/remaining").count() == len(rows) - len(gone)
    lobby = (tmp_path / "matches/round=2").glob("part-*")
    lines = next(lobby).read_text().split("\n")
    assert [len(x.split(",")) for x in lines] == [20, 20, 20, 20, 1, 1] and lines[4] == ""


def test_match_quality(spark, tmp_path):
    rows = with_gaps(QUEUES["mixed"] + [("8", "900", "99000")])
    queue_frame(spark, rows).write.parquet(os.path.join(tmp_path, "player_queue.parquet"))
    best, found = defaultdict(list), similarities(rows)
    for (p, q), s in found.items():
        best[p].append((-round(s * len(rows), 9), q))
    buckets = {p: (int(league), int(float(ping) / 25 + 0.5), int(float(hours) / 500 + 0.5), float(ping))
               for p, league, ping, hours in rows}
    want = []
    for league in sorted({b[0] for b in buckets.values()}):
        own = [p for p, b in buckets.items() if b[0] == league]
        pairs = [(buckets[p], buckets[min(best[p])[1]]) for p in own if p in best]
        want.append((league, len(own), len(pairs), *(sum(a[i] == b[i] for a, b in pairs) for i in range(3)),
                     mean(abs(a[3] - b[3]) for a, b in pairs) if pairs else None))
    got = sorted(map(tuple, match_quality_by_league(spark, str(tmp_path)).collect()))
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6] for r in got] == [near(r[6]) for r in want]


def test_node_ids_are_dense_and_unique(spark, six_players):
    nodes = index_nodes(queue_buckets(six_players, MatchConfig()), MatchConfig()).collect()
    names = {"player0", "player5", "mmr5", "mmr1", "ping2", "ping5", "hrs0", "hrs20"}
    assert sorted(r.node_id for r in nodes) == list(range(len({r.node for r in nodes})))
    assert names <= {r.node for r in nodes}


def test_copies_of_a_block_hold_the_same_records(spark, six_players):
    copies = replicate_block(six_players, copies=3, block=4)
    rows = {r.priority: tuple(r[f] for f in RECORD_FIELDS) for r in copies.collect()}
    first = {r.priority: tuple(r[f] for f in RECORD_FIELDS) for r in six_players.where(F.col("priority") < 4).collect()}
    assert rows == {4 * c + p: record for c in range(3) for p, record in first.items()}
