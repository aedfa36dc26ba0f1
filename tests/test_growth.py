"""The sizes that Spark estimates for a loop's tables must not grow with its passes."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.llm.components import connected_components, forest_roots
from lobbyrank.operators.pairing import pair_queue

from conftest import queue_frame


def digits(df, capsys) -> int:
    """Digits of the largest size that Spark estimates for a part of the plan."""
    capsys.readouterr()
    df.explain(mode="cost")
    return max((int(e) for e in re.findall(r"E\+(\d+) B", capsys.readouterr().out)), default=0)


def test_estimates_stay_small_in_long_chains(spark, capsys):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    components = connected_components(chain)
    assert {r["component"] for r in components.collect()} == {0}
    assert digits(components, capsys) < 200
    roots = forest_roots(chain)
    assert {r["root"] for r in roots.collect()} == {0}
    assert digits(roots, capsys) < 200


def test_estimates_stay_small_while_pairing(spark, capsys):
    rows = [(str(i % 3), str(25 * (i % 4)), str(500 * (i % 11))) for i in range(60)]
    pairs = pair_queue(queue_frame(spark, rows), MatchConfig())
    assert pairs.count() == 60
    assert digits(pairs, capsys) < 200
