"""Matchmaking rounds: fixture groups, a brute-force multi-round run, and restarts."""

from __future__ import annotations

import tempfile

import pytest

from lobbyrank.config import MatchConfig
from lobbyrank.operators.rounds import RoundStopped, match_rounds

from conftest import SIX_PLAYERS, brute_force_walk, queue_frame

CFG = MatchConfig()


def brute_force_rounds(rows, rounds):
    """Rounds straight from the definition, with the dense walk on what is left."""
    left = [(i,) + r for i, r in enumerate(rows)]
    log = []
    for rnd in range(1, rounds + 1):
        if not left:
            break
        n = len(left)
        head = min(p for p, *_ in left)
        s = brute_force_walk(left, target=head)
        cands = [(p, s[f"player{p}"]) for p, *_ in left if p != head and f"player{p}" in s]
        cands.sort(key=lambda c: (-round(c[1] * n, 9), c[0]))
        group = [(rnd, head, True, None)] + ([(rnd, cands[0][0], False, cands[0][1])] if cands else [])
        log += group
        gone = {g[1] for g in group}
        left = [r for r in left if r[0] not in gone]
    return log


def test_six_players_all_rounds_match_brute_force(spark, six_players):
    log = match_rounds(six_players, CFG, 6, tempfile.mkdtemp(prefix="lobbyrank-log-") + "/log").collect()
    got = sorted((r["round"], r.player_id, r.is_head) for r in log)
    assert got == [(1, 0, True), (1, 1, False), (2, 2, True), (2, 5, False), (3, 3, True),
                   (4, 4, True)]
    score = [r.score for r in log if r.player_id == 5][0]
    assert score == pytest.approx(0.113399019012, abs=1e-12)


def test_rounds_on_odd_rows_match_brute_force(spark):
    # invented queue with repeated signatures, halves, missing hours and an isolated player
    rows = [(str(1 + i % 4), str(25 * (i % 5) + 12.5 * (i % 2)), '"?"' if i % 7 == 3 else str(250 * (i % 6)))
            for i in range(23)] + [("8", "500", "99999")]
    q = queue_frame(spark, rows)
    got = match_rounds(q, CFG, 8, tempfile.mkdtemp(prefix="lobbyrank-log-") + "/log").collect()
    want = brute_force_rounds(rows, 8)
    assert sorted((r["round"], r.player_id, r.is_head) for r in got) == \
        sorted((a, b, c) for a, b, c, _ in want)
    ws = {b: d for _, b, _, d in want}
    for r in got:
        if r.score is not None:
            assert r.score == pytest.approx(ws[r.player_id], rel=1e-12)


def test_restart_after_stop_gives_the_same_log(spark, six_players):
    base = tempfile.mkdtemp(prefix="lobbyrank-resume-")
    full = match_rounds(six_players, CFG, 3, base + "/a/log").collect()
    for stop in (0, 1, 2):
        path = f"{base}/stop{stop}/log"
        with pytest.raises(RoundStopped):
            match_rounds(six_players, CFG, 3, path, stop_after=stop, partial_round=True)
        again = match_rounds(six_players, CFG, 3, path).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, full))


def test_empty_queue_stops_without_error(spark):
    q = queue_frame(spark, [SIX_PLAYERS[0]])
    log = match_rounds(q, CFG, 3, tempfile.mkdtemp(prefix="lobbyrank-log-") + "/log").collect()
    assert [(r["round"], r.player_id) for r in log] == [(1, 0)]
