"""Plan checks: the work stays in the JVM, scans read only needed columns, and the walk's ten
steps add no shuffle."""

from __future__ import annotations

import os
import re

import pytest

from lobbyrank.config import MatchConfig
from lobbyrank.operators.walk import QueueGraph
from lobbyrank.plans import graph_queries, prep_queries, walk_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", [
    graph_queries.player_features, graph_queries.bucket_degrees, graph_queries.transition_matrix,
    walk_queries.walk_scores, walk_queries.all_best_matches, prep_queries.repeat_queuers,
])
def test_no_python_in_plans(spark, folder, query):
    text = plan_text(query(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_matching_columns(spark, folder):
    text = plan_text(graph_queries.player_features(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    names = {field.split(":")[0] for field in schema.split(",")}
    assert names == {"priority", "league_index", "action_latency", "total_hours"}


def test_walk_steps_do_not_shuffle(spark, folder):
    queue = spark.read.parquet(os.path.join(folder, "player_queue.parquet"))
    graph = QueueGraph.build(queue, MatchConfig())
    walk = graph.walk(graph.head_seed(0))
    walk.collect()
    text = walk._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    seed_exchanges = re.findall(r"Exchange hashpartitioning\(seed#\d+L?, \d+\)", text)
    assert len(seed_exchanges) == 1
    assert "Exchange hashpartitioning(seed#" in text
    assert not re.search(r"Exchange hashpartitioning\(seed#\d+L?, kind", text)
