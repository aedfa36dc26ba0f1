"""Queries over the player-bucket graph of a queue: features, buckets, degrees, classes,
adjacency, node ids, the transition matrix, the head and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyrank.operators import graph as G
from lobbyrank.operators.features import (
    bucketize,
    check_priorities,
    project_features,
    queue_buckets,
    select_target,
)
from lobbyrank.plans.tables import match_config, player_queue


def player_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three matching features of every entry as numbers, missing hours as 0."""
    config = match_config(spark, folder)
    return project_features(player_queue(spark, folder), config)


def feature_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry's three buckets, the nearest multiples of the widths (halves up)."""
    config = match_config(spark, folder)
    return queue_buckets(player_queue(spark, folder), config)


def bucket_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's links to its three buckets with the attribute weights."""
    config = match_config(spark, folder)
    return G.bucket_membership(queue_buckets(player_queue(spark, folder), config), config)


def bucket_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per bucket and their share of the queue, which exposes skewed buckets."""
    config = match_config(spark, folder)
    classes = G.signature_classes(queue_buckets(player_queue(spark, folder), config), config)
    degrees = G.bucket_degrees(classes, config)
    total = degrees.groupBy("kind").agg(F.sum("degree").alias("_n"))
    return degrees.join(total, "kind").select(
        "kind", "bucket", F.col("degree").alias("players"),
        (F.col("degree") / F.col("_n")).alias("share"))


def signature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per combination of buckets, the classes of interchangeable players."""
    config = match_config(spark, folder)
    classes = G.signature_classes(queue_buckets(player_queue(spark, folder), config), config)
    return classes.select(*config.bucket_columns(), "players",
                          F.col("cls").alias("min_priority"))


def node_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's degree and its sorted neighbour names."""
    config = match_config(spark, folder)
    return G.node_adjacency(queue_buckets(player_queue(spark, folder), config), config)


def node_index(spark: SparkSession, folder: str) -> DataFrame:
    """A dense integer id for every node of the graph."""
    config = match_config(spark, folder)
    return G.index_nodes(queue_buckets(player_queue(spark, folder), config), config)


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted transition matrix of the walk with restart toward the head."""
    config = match_config(spark, folder)
    queue = player_queue(spark, folder)
    check_priorities(queue, 0)
    return G.transition_matrix(queue_buckets(queue, config), config, target=0)


def queue_head(spark: SparkSession, folder: str) -> DataFrame:
    """The head of the queue with its features and buckets."""
    config = match_config(spark, folder)
    queue = player_queue(spark, folder)
    head = queue.where(F.col("priority") == 0)
    feats = bucketize(project_features(head, config), config, keep_values=True)
    n = head.count()
    if n != 1:
        raise ValueError(f"expected exactly one entry with priority 0, found {n}")
    return head.select("priority", "game_id").join(feats, "priority")


def head_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Entries sharing at least one bucket with the head: the walk's two-step reach."""
    config = match_config(spark, folder)
    queue = player_queue(spark, folder)
    check_priorities(queue, 0)
    buckets = queue_buckets(queue, config)
    head = select_target(buckets, 0).collect()[0]
    same = [F.col(c) == F.lit(head[c]) for c in config.bucket_columns()]
    shared = sum((F.when(s, 1).otherwise(0) for s in same), F.lit(0))
    flags = [s.alias(f"same_{a.kind}") for s, a in zip(same, config.attributes)]
    return (
        buckets.where(F.col("priority") != 0)
        .select("priority", *flags, shared.cast("int").alias("shared"))
        .where(F.col("shared") > 0)
    )
