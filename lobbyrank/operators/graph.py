"""The player-bucket graph: membership edges, bucket degrees, signature classes, adjacency
lists, dense node ids and the explicit transition matrix.

Every player links to one bucket per attribute and back.  Nothing here collects a bucket's
players unless the caller asks for adjacency lists: degrees come from partial (map-side)
counts, so a bucket holding a third of the queue costs one counter per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import node_name
from lobbyrank.operators.numbering import dense_number
from lobbyrank.session import cut_lineage

PLAYER = "player"
CLASS = "sig"
# Largest bucket-level table (rows) joined by broadcast; beyond it joins shuffle instead.
BUCKET_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame, limit: int = BUCKET_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it has at most ``limit`` rows (counted once, so the
    table should be cheap to compute); larger tables are left to a shuffled join."""
    return F.broadcast(table) if table.count() <= limit else table


def _membership_struct(config: MatchConfig, weight_scale: float = 1.0):
    return F.array(*[
        F.struct(
            F.lit(a.kind).alias("kind"),
            F.col(f"{a.kind}_bucket").alias("bucket"),
            F.lit(float(a.weight) * weight_scale).alias("weight"),
        )
        for a in config.attributes
    ])


def bucket_membership(buckets: DataFrame, config: MatchConfig,
                      carry: list[str] | None = None) -> DataFrame:
    """One row per entry and attribute: (priority, kind, bucket, weight), plus any ``carry``
    columns.  Each row stands for the two directed edges player -> bucket and bucket -> player."""
    return buckets.select(
        "priority", *(carry or []), F.inline(_membership_struct(config))
    )


def signature_classes(buckets: DataFrame, config: MatchConfig) -> DataFrame:
    """Entries grouped by their combination of buckets, the classes of interchangeable players:
    (``cls``, ``players``, ``<kind>_bucket``...).  ``cls`` is the lowest priority of the class,
    unique because priorities are.  The aggregation is partial per task first, so a hot
    combination costs one row per task before the shuffle."""
    cols = config.bucket_columns()
    return buckets.groupBy(*cols).agg(
        F.min("priority").alias("cls"), F.count(F.lit(1)).alias("players")
    )


def class_membership(classes: DataFrame, config: MatchConfig) -> DataFrame:
    """(cls, players, kind, bucket, weight): each class linked to its buckets."""
    return classes.select("cls", "players", F.inline(_membership_struct(config)))


def bucket_degrees(classes: DataFrame, config: MatchConfig) -> DataFrame:
    """(kind, bucket, degree): the number of entries in every non-empty bucket."""
    return (
        class_membership(classes, config)
        .groupBy("kind", "bucket")
        .agg(F.sum("players").cast("bigint").alias("degree"))
    )


def shared_players(classes: DataFrame, config: MatchConfig) -> DataFrame:
    """(kind, key, dst_kind, dst_key, players): how many players two buckets share, for every pair that
    shares any.  A bucket shares all its players with itself."""
    pairs = F.array(*[
        F.struct(F.lit(a.kind).alias("kind"), F.col(f"{a.kind}_bucket").alias("key"),
                 F.lit(b.kind).alias("dst_kind"), F.col(f"{b.kind}_bucket").alias("dst_key"))
        for a in config.attributes for b in config.attributes])
    return classes.select("players", F.inline(pairs)).groupBy("kind", "key", "dst_kind", "dst_key").agg(
        F.sum("players").alias("players"))


def player_edges(buckets: DataFrame, config: MatchConfig, degrees: DataFrame) -> DataFrame:
    """The explicit walk edges between players and buckets, named nodes:
    (src, dst, weight) with player -> bucket ``beta * weight`` and bucket -> player
    ``beta / degree``."""
    beta = float(config.beta)
    m = bucket_membership(buckets, config).join(broadcast_if_small(degrees), ["kind", "bucket"])
    pname = node_name(PLAYER, F.col("priority"))
    bname = node_name(F.col("kind"), F.col("bucket"))
    out = m.select(pname.alias("src"), bname.alias("dst"),
                   (F.lit(beta) * F.col("weight")).alias("weight"))
    back = m.select(bname.alias("src"), pname.alias("dst"),
                    (F.lit(beta) / F.col("degree")).alias("weight"))
    return out.unionByName(back)


def add_restart(edges: DataFrame, nodes: DataFrame, target: str, restart: float) -> DataFrame:
    """Add ``restart`` from every node (``nodes`` has one ``src`` column of names) to the
    ``target`` node, summed with any edge already on that pair.  Only edges into the target can
    collide, and those are at most one per attribute, so they are merged through a broadcast of
    that handful of rows instead of a shuffle of the whole matrix."""
    into_target = edges.where(F.col("dst") == F.lit(target)).select(
        "src", F.col("weight").alias("edge_weight"))
    restart_rows = nodes.join(F.broadcast(into_target), "src", "left").select(
        "src", F.lit(target).alias("dst"),
        (F.lit(float(restart)) + F.coalesce(F.col("edge_weight"), F.lit(0.0))).alias("weight"),
    )
    return edges.where(F.col("dst") != F.lit(target)).unionByName(restart_rows)


def transition_matrix(buckets: DataFrame, config: MatchConfig, target: int = 0) -> DataFrame:
    """The explicit transition matrix with restart: (src, dst, weight) per pair with weight > 0.
    Every node, the target included, sends ``1 - beta`` to the target; each source's weights
    sum to 1."""
    classes = signature_classes(buckets, config)
    degrees = cut_lineage(bucket_degrees(classes, config))
    edges = player_edges(buckets, config, degrees)
    nodes = buckets.select(node_name(PLAYER, F.col("priority")).alias("src")).unionByName(
        degrees.select(node_name(F.col("kind"), F.col("bucket")).alias("src"))
    )
    return add_restart(edges, nodes, f"{PLAYER}{int(target)}", 1.0 - float(config.beta))


def node_adjacency(buckets: DataFrame, config: MatchConfig) -> DataFrame:
    """(node, degree, neighbors): every node with its degree and neighbour names sorted by bytes.

    Player rows need no shuffle.  Bucket rows collect their players' names, so a bucket's list
    is as long as the bucket; build it only when the lists themselves are wanted.
    """
    bnames = [node_name(a.kind, F.col(f"{a.kind}_bucket")) for a in config.attributes]
    players = buckets.select(
        node_name(PLAYER, F.col("priority")).alias("node"),
        F.lit(len(config.attributes)).cast("bigint").alias("degree"),
        F.array_sort(F.array(*bnames)).alias("neighbors"),
    )
    m = bucket_membership(buckets, config)
    bucket_rows = m.groupBy("kind", "bucket").agg(
        F.count(F.lit(1)).alias("degree"),
        F.array_sort(F.collect_list(node_name(PLAYER, F.col("priority")))).alias("neighbors"),
    ).select(node_name(F.col("kind"), F.col("bucket")).alias("node"), "degree", "neighbors")
    return players.unionByName(bucket_rows)


def graph_nodes(buckets: DataFrame, config: MatchConfig) -> DataFrame:
    """(node, kind, key): every player and every non-empty bucket."""
    players = buckets.select(
        node_name(PLAYER, F.col("priority")).alias("node"),
        F.lit(PLAYER).alias("kind"), F.col("priority").alias("key"),
    )
    degrees = bucket_degrees(signature_classes(buckets, config), config)
    bucket_nodes = degrees.select(
        node_name(F.col("kind"), F.col("bucket")).alias("node"),
        F.col("kind"), F.col("bucket").alias("key"),
    )
    return players.unionByName(bucket_nodes)


def index_nodes(buckets: DataFrame, config: MatchConfig) -> DataFrame:
    """(node, node_id): dense ids 0..n-1 over all nodes, in (kind, key) order."""
    return dense_number(graph_nodes(buckets, config), ["kind", "key"], "node_id").select(
        "node", "node_id")
