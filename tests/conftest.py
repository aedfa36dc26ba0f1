"""Shared fixtures: one local Spark session, small invented queues, and a brute-force walk."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import SparkSession

from lobbyrank.functions.columns import RECORD_FIELDS

QUEUE_SCHEMA = "priority long, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lobbyrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lobbyrank-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def record(priority: int, league: str, latency: str, hours: str | None, **extra) -> tuple:
    """A queue row: the three matching fields given, game_id 100 + priority, the rest '0'."""
    rec = {f: "0" for f in RECORD_FIELDS}
    rec.update(game_id=str(100 + priority), league_index=league, action_latency=latency,
               total_hours=hours)
    rec.update(extra)
    return (priority,) + tuple(rec[f] for f in RECORD_FIELDS)


# Six invented players: twins, exact halves, a missing value, an unreachable player.
SIX_PLAYERS = [("5", "40.0", "3000"), ("5", "42.0", "2900"), ("5", "62.5", "250"),
           ("3", "45.0", '"?"'), ("1", "120.0", "10000"), ("3", "70.0", "100")]


def queue_frame(spark, rows):
    return spark.createDataFrame(
        [record(i, *r) if len(r) == 3 else record(*r) for i, r in enumerate(rows)], QUEUE_SCHEMA)


@pytest.fixture()
def six_players(spark):
    return queue_frame(spark, SIX_PLAYERS)


def brute_force_walk(rows, target: int = 0, beta: float = 0.8, steps: int = 10,
                     widths=(1.0, 25.0, 500.0), weights=(0.45, 0.45, 0.10)):
    """Dense power iteration over every player and bucket node, straight from the definition.
    ``rows`` are (priority, league, latency, hours) tuples.  Returns {node name: score} after
    ``steps`` steps (players and buckets, zeros dropped)."""
    def val(x, missing):
        if x is None or (missing and x == '"?"'):
            return 0.0
        return float(x)
    names, members = [], []
    for p, league, lat, hrs in rows:
        vals = (val(league, False), val(lat, False), val(hrs, True))
        members.append([f"{k}{int(np.floor(v / w + 0.5))}"
                        for k, v, w in zip(("mmr", "ping", "hrs"), vals, widths)])
        names.append(f"player{p}")
    buckets = sorted({b for m in members for b in m})
    index = {n: i for i, n in enumerate(names + buckets)}
    size = len(index)
    deg = {b: sum(b in m for m in members) for b in buckets}
    P = np.zeros((size, size))
    for i, m in enumerate(members):
        for b, w in zip(m, weights):
            P[index[b], i] += beta * w
            P[i, index[b]] += beta / deg[b]
    t = index[f"player{target}"]
    P[t, :] += 1.0 - beta
    v = np.zeros(size)
    v[t] = 1.0
    for _ in range(steps):
        v = P @ v
    return {n: v[i] for n, i in index.items() if v[i] > 0}
