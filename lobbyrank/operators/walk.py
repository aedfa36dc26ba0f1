"""Random walk with restart (personalized PageRank) on the player-bucket graph.

With target ``t``, restart probability ``1 - beta`` and bucket degrees ``deg``::

    p_0 = e_t,  q_0 = 0
    q_k(b) = beta * w(b) * sum over players i in b of p_{k-1}(i)
    p_k(i) = beta * sum over buckets b of i of q_{k-1}(b) / deg(b)  +  (1 - beta) * [i = t]

Players only pass mass on between buckets, so the walk runs on buckets alone.  With
``r(b) = beta * w(b)`` on the target's own buckets, and ``n(b, b')`` players in both buckets::

    M(b, b') = beta^2 * w(b) * n(b, b') / deg(b')
    q_1 = r,  q_2 = (1 - beta) * r,  q_{k+2} = M q_k + (1 - beta) * r

Two steps are thus one product with a table whose size depends on the number of buckets, not of
players: ten steps take four products.  Players with the same buckets, a signature class, have the
same score (the target apart, which also holds the restart mass), so player scores are worked out once
per class at the end.

The result is linear in ``r``.  For many targets, one walk per bucket therefore serves all of them:
a target's scores are the sum of those of its buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.operators.features import queue_buckets
from lobbyrank.operators.graph import (
    CLASS,
    PLAYER,
    class_membership,
    shared_players,
    signature_classes,
)
from lobbyrank.session import cut_lineage

# Largest class-level table (rows) that is broadcast to every task; about 40 bytes a row.
CLASS_BROADCAST_ROWS = 2_000_000


@dataclass
class QueueGraph:
    """The walk's view of one queue: entries with their class, the classes, and the products between
    buckets.  Classes and products are small and reused, so they are checkpointed once (which also
    keeps them in few partitions)."""

    config: MatchConfig
    classes: DataFrame  # cls, players, <kind>_bucket...
    entries: DataFrame | None  # priority, cls
    class_rows: int  # links between classes and buckets, or an upper bound
    entry_count: int | None = None
    _products: DataFrame | None = None
    _unit_walks: DataFrame | None = None

    @classmethod
    def build(cls, queue: DataFrame, config: MatchConfig) -> "QueueGraph":
        return cls.of_buckets(queue_buckets(queue, config), config)

    @classmethod
    def of_buckets(cls, buckets: DataFrame, config: MatchConfig) -> "QueueGraph":
        """The graph of entries whose buckets are known: (priority, <kind>_bucket...)."""
        classes = cut_lineage(signature_classes(buckets, config))
        stats = classes.agg(F.count(F.lit(1)).alias("c"), F.sum("players").alias("n")).collect()[0]
        graph = cls(config, classes, None, int(stats["c"]) * len(config.attributes),
                    int(stats["n"] or 0))
        graph.entries = graph.classes_of(buckets)
        return graph

    def classes_of(self, buckets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """(priority, cls, carry...) for entries given with their buckets.  The class table is
        broadcast when small, so a class holding a third of the queue is never one task's."""
        cols = self.config.bucket_columns()
        return buckets.join(self.small(self.classes.select("cls", *cols)), cols).select(
            "priority", "cls", *carry)

    def size(self) -> int:
        """N, the number of entries (a sum over the class table)."""
        if self.entry_count is None:
            self.entry_count = int(self.classes.agg(F.sum("players")).collect()[0][0] or 0)
        return self.entry_count

    def small(self, table: DataFrame) -> DataFrame:
        """A class-level table, broadcast when the counted classes are within the limit; beyond it
        the join shuffles instead."""
        return F.broadcast(table) if self.class_rows <= CLASS_BROADCAST_ROWS else table

    @property
    def products(self) -> DataFrame:
        """M: (kind, key, dst_kind, dst_key, weight, degree), where ``degree`` is the first bucket's."""
        if self._products is None:
            beta = float(self.config.beta)
            weight = F.lit(0.0)
            for a in self.config.attributes:
                weight = F.when(F.col("dst_kind") == a.kind, F.lit(float(a.weight))).otherwise(weight)
            degree = F.max("players").over(Window.partitionBy("kind", "key"))
            self._products = cut_lineage(
                shared_players(self.classes, self.config).withColumn("degree", degree).select(
                    "kind", "key", "dst_kind", "dst_key", "degree",
                    (F.lit(beta * beta) * weight * F.col("players") / F.col("degree")).alias("weight")))
        return self._products

    def membership(self) -> DataFrame:
        """(cls, kind, key, base): each class with its buckets and ``beta * weight`` on them."""
        return class_membership(self.classes, self.config).select(
            "cls", "kind", F.col("bucket").alias("key"),
            (F.lit(float(self.config.beta)) * F.col("weight")).alias("base"))

    def start(self, seeds: DataFrame, steps: int) -> DataFrame:
        """The first two bucket states of each walk, such that ``(steps - 1) // 2`` products lead to
        the state before the last step (``held``, which the players get) and after it (``score``).
        ``seeds`` holds (seed, kind, key, base), the buckets where the restart enters.  The state is
        hash-partitioned by seed once (adaptive execution sizes the partitions), and every product
        keeps that."""
        restart = F.lit(1.0 - float(self.config.beta)) * F.col("base")
        first, second = (F.col("base"), restart) if steps % 2 == 0 else (F.lit(0.0), F.col("base"))
        return seeds.select("seed", "kind", "key", restart.alias("restart"), first.alias("held"),
                            second.alias("score")).repartition("seed")

    def step(self, state: DataFrame) -> DataFrame:
        """Two steps of every walk: one product of both states, plus the restart.  A bucket is always
        linked with itself, which carries its restart on."""
        own = (F.col("kind") == F.col("dst_kind")) & (F.col("key") == F.col("dst_key"))
        restart = F.sum(F.when(own, F.col("restart")).otherwise(0.0))
        moved = state.join(F.broadcast(self.products), ["kind", "key"])
        return moved.groupBy("seed", F.col("dst_kind").alias("kind"), F.col("dst_key").alias("key")).agg(
            restart.alias("restart"),
            *((F.sum(F.col(c) * F.col("weight")) + restart).alias(c) for c in ("held", "score")))

    def bucket_walk(self, seeds: DataFrame, steps: int | None = None) -> DataFrame:
        """Run all walks: (seed, kind, key, restart, held, score) for every reached bucket."""
        steps = self.config.iterations if steps is None else int(steps)
        state = self.start(seeds, steps)
        for _ in range((steps - 1) // 2):
            state = self.step(state)
        return state

    def scores(self, state: DataFrame, buckets: bool = True) -> DataFrame:
        """(seed, kind, key, score) from a bucket state.  Rows of kind ``sig`` hold the score of each
        member of class ``key`` that is not the target, which scores ``1 - beta`` more.  Only reached
        nodes have rows."""
        own = self.products.where("kind = dst_kind and key = dst_key")
        beta = float(self.config.beta)
        # A bucket gives every player the same share of what it held, and keeps its own score.
        links = self.membership().join(F.broadcast(own.select("kind", "key", "degree")), ["kind", "key"]).select(
            "kind", "key", F.lit(CLASS).alias("dst_kind"), F.col("cls").alias("dst_key"),
            (F.lit(beta) / F.col("degree")).alias("share"), F.lit(0.0).alias("kept"))
        if buckets:
            links = links.unionByName(own.select(
                "kind", "key", "dst_kind", "dst_key", F.lit(0.0).alias("share"), F.lit(1.0).alias("kept")))
        return state.join(self.small(links), ["kind", "key"]).groupBy(
            "seed", F.col("dst_kind").alias("kind"), F.col("dst_key").alias("key")).agg(
            F.sum(F.col("held") * F.col("share") + F.col("score") * F.col("kept")).alias("score")
        ).where("score > 0")

    def walk(self, seeds: DataFrame, steps: int | None = None) -> DataFrame:
        """One walk for each (seed, cls): (seed, kind, key, score) of reached classes and buckets
        after the last step."""
        return self.scores(self.bucket_walk(seeds.join(self.membership(), "cls"), steps))

    def trace(self, seeds: DataFrame) -> DataFrame:
        """(step, seed, kind, key, score) after every step, classes and buckets as in :meth:`walk`."""
        steps = self.config.iterations
        starts = cut_lineage(seeds.join(self.membership(), "cls"))
        found = [self.walk(seeds, k).select(F.lit(k).alias("step"), "*") for k in (1, 2) if k <= steps]
        state = self.start(starts, 2)
        for k in range(3, steps + 1, 2):
            # before the product, ``score`` is the state of step k - 1; after it, ``held`` that of step k
            before, state = state, cut_lineage(self.step(state))
            odd = before.select("seed", "kind", "key", F.col("score").alias("held")).join(
                state.select("seed", "kind", "key", F.col("held").alias("score")),
                ["seed", "kind", "key"], "full").fillna(0.0)
            found.append(self.scores(odd).select(F.lit(k).alias("step"), "*"))
            if k < steps:
                found.append(self.scores(state).select(F.lit(k + 1).alias("step"), "*"))
        out = found[0]
        for t in found[1:]:
            out = out.unionByName(t)
        return out

    def unit_walks(self) -> DataFrame:
        """What reaches every bucket from a walk that restarts at one bucket: (from_kind, from_key, kind,
        key, held), with one walk per bucket.  Checkpointed, and shared by all targets."""
        if self._unit_walks is None:
            own = self.products.where("kind = dst_kind and key = dst_key").select("kind", "key")
            bases = self.membership().groupBy("kind").agg(F.max("base").alias("base"))
            seeds = own.join(F.broadcast(bases), "kind").select(
                F.struct("kind", "key").alias("seed"), "kind", "key", "base")
            self._unit_walks = cut_lineage(self.bucket_walk(seeds).where("held > 0").select(
                F.col("seed.kind").alias("from_kind"), F.col("seed.key").alias("from_key"),
                "kind", "key", "held"))
        return self._unit_walks

    def target_scores(self, seeds: DataFrame) -> DataFrame:
        """Class scores of many walks, one per (seed, cls), as in :meth:`walk`: the sums of the walks
        from the buckets of each target's class."""
        links = self.membership().select("cls", F.col("kind").alias("from_kind"),
                                         F.col("key").alias("from_key"))
        held = seeds.join(self.small(links), "cls").join(
            F.broadcast(self.unit_walks()), ["from_kind", "from_key"]).groupBy("seed", "kind", "key").agg(
            F.sum("held").alias("held"), F.lit(0.0).alias("score"))
        return self.scores(held, buckets=False)

    def head_seed(self, priority: int = 0) -> DataFrame:
        """(seed, cls) for a walk restarting at the entry with ``priority``; the seed id is the
        priority itself."""
        return self.entries.where(F.col("priority") == F.lit(priority)).select(
            F.col("priority").alias("seed"), "cls")

    def player_scores(self, class_scores: DataFrame, targets: DataFrame) -> DataFrame:
        """Expand class scores to players: (seed, priority, score) for every reached entry
        other than each seed's target.  ``targets`` holds (seed, target priority).  The class
        table is small, so this is a join of the entries with it and no per-player walk."""
        cs = class_scores.where(F.col("kind") == F.lit(CLASS)).select(
            "seed", F.col("key").alias("cls"), "score")
        return (
            self.entries.join(self.small(cs), "cls")
            .join(self.small(targets.withColumnRenamed("priority", "target")), "seed")
            .where(F.col("priority") != F.col("target"))
            .select("seed", "priority", "score")
        )

    def node_scores(self, class_scores: DataFrame, target: int) -> DataFrame:
        """(kind, key, score) for every reached node of a single-target walk: players (the
        target with its restart mass) and buckets."""
        restart = 1.0 - float(self.config.beta)
        buckets = class_scores.where(F.col("kind") != F.lit(CLASS)).select("kind", "key", "score")
        cs = class_scores.where(F.col("kind") == F.lit(CLASS)).select(
            F.col("key").alias("cls"), "score")
        players = self.entries.join(self.small(cs), "cls", "left").select(
            F.lit(PLAYER).alias("kind"), F.col("priority").alias("key"),
            (F.coalesce(F.col("score"), F.lit(0.0))
             + F.when(F.col("priority") == F.lit(int(target)), F.lit(restart)).otherwise(0.0))
            .alias("score"),
        ).where(F.col("score") > 0)
        return players.unionByName(buckets)


def seed_vector(targets: DataFrame) -> DataFrame:
    """One-hot start vectors with the zeros dropped: (seed, node, score = 1.0) from
    (seed, node) rows."""
    return targets.select("seed", "node", F.lit(1.0).alias("score"))


def sparse_multiply(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """One product of a sparse matrix (src, dst, weight) with sparse column vectors
    (seed, node, score): an inner equi-join on ``src = node``, a product and a sum per
    (seed, dst).  Many vectors (seeds) multiply at once."""
    return (
        matrix.join(vector.withColumnRenamed("node", "src"), "src")
        .groupBy("seed", F.col("dst").alias("node"))
        .agg(F.sum(F.col("weight") * F.col("score")).alias("score"))
    )


def explicit_walk(matrix: DataFrame, target_node: str, steps: int = 10,
                  checkpoint_every: int = 5) -> DataFrame:
    """The walk as repeated products of the explicit transition matrix (src, dst, weight) with
    the score vector, starting from the one-hot vector of ``target_node``; returns
    (node, score) for reached nodes.  Restart edges must be part of the matrix (see
    :func:`lobbyrank.operators.graph.transition_matrix`)."""
    spark = matrix.sparkSession
    vector = seed_vector(spark.createDataFrame([(0, target_node)], "seed long, node string"))
    for k in range(1, steps + 1):
        vector = sparse_multiply(matrix, vector)
        if checkpoint_every and k % checkpoint_every == 0 and k < steps:
            vector = cut_lineage(vector)
    return vector.select("node", "score")


def converged_walk(graph: QueueGraph, seeds: DataFrame, tolerance: float = 1e-10,
                   block: int = 10, max_products: int = 1000) -> DataFrame:
    """The stationary scores ``q = M q + (1 - beta) r`` of buckets and the players' from them, by
    repeated products.  Each shrinks the error by ``beta ** 2`` at least.  After every ``block`` of
    them the state is checkpointed, and the run stops once no bucket changed by more than ``tolerance``
    (relative) since the last block.  Fails if that takes over ``max_products``.  Returns (seed, kind,
    key, score)."""
    state = graph.start(seeds.join(graph.membership(), "cls"), 2)
    last = None
    for _ in range(0, max_products, block):
        for _ in range(block):
            state = graph.step(state)
        state = cut_lineage(state)
        if last is not None:
            change = F.max(F.abs(F.col("held") - F.coalesce("__last", F.lit(0.0))) / F.col("held"))
            found = state.join(last, ["seed", "kind", "key"], "left").agg(change).collect()[0][0]
            if found is None or found < tolerance:
                return graph.scores(state.withColumn("score", F.col("held")))
        last = state.select("seed", "kind", "key", F.col("held").alias("__last"))
    raise RuntimeError(f"the walk has not settled within {max_products} products")
