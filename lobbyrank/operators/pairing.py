"""Pairing the whole queue at once, the most similar entries first.

Taken literally, one goes through all pairs of entries from the highest score down and matches each whose
entries are both free.  Entries of a signature class share their scores, so the same result follows from
classes.  Two classes that score highest for each other among all that still have free entries can be
matched right away, whatever the rest of the queue does: their entries pair off in order of priority until
one class is used up.  This repeats on what is left.  Many classes are matched in each pass, so a queue
takes a few passes, over pairs of classes and never of entries.

Where several partners tie for a class, priorities decide.  Such classes wait until they hold the highest
score of all; then their lowest entries are paired one by one."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lobbyrank.config import MatchConfig
from lobbyrank.functions.columns import rank_key
from lobbyrank.operators.features import check_priorities
from lobbyrank.operators.numbering import dense_number
from lobbyrank.operators.walk import QueueGraph
from lobbyrank.session import cut_lineage, store_step

# Stretches of paired entries: positions from ``from_a`` in class a with those from ``from_b`` in class b.
RUNS = "a long, b long, from_a long, from_b long, n long, score double"
TIED_ENTRIES = 5_000  # of each class, paired one by one at a time
RUN_PARTITIONS = 8


def class_pairs(graph: QueueGraph) -> DataFrame:
    """(a, b, score, key) for every two classes that reach each other, ``a <= b``; ``key`` is the score
    as it is compared."""
    classes = graph.classes.select(F.col("cls").alias("seed"), "cls")
    return graph.target_scores(classes).where(F.col("seed") <= F.col("key")).select(
        F.col("seed").alias("a"), F.col("key").alias("b"), "score",
        rank_key(F.col("score"), graph.size()).alias("key"))


def _free(classes: DataFrame, runs: DataFrame) -> DataFrame:
    """(cls, at, free): how many entries of each class are paired, and how many are left."""
    used = runs.select(F.explode(F.array("a", "b")).alias("cls"), "n").groupBy("cls").agg(F.sum("n").alias("at"))
    return classes.join(F.broadcast(used), "cls", "left").select(
        "cls", F.coalesce("at", F.lit(0)).alias("at"),
        (F.col("players") - F.coalesce("at", F.lit(0))).alias("free"))


def _open_pairs(pairs: DataFrame, free: DataFrame, graph: QueueGraph) -> DataFrame:
    """Pairs of classes that both still have a free entry, with where these start."""
    left = free.where("free > 0")
    for side in ("a", "b"):
        pairs = pairs.join(graph.small(left.select(
            F.col("cls").alias(side), F.col("at").alias(f"from_{side}"), F.col("free").alias(f"free_{side}"))),
            side)
    return pairs.where("a < b or free_a > 1")


def _mutual(open_pairs: DataFrame) -> DataFrame:
    """Pair off classes that are each other's only best partner."""
    ends = open_pairs.withColumn("cls", F.explode(F.array_distinct(F.array("a", "b"))))
    best = ends.withColumn("rank", F.rank().over(Window.partitionBy("cls").orderBy(F.desc("key")))).where(
        "rank = 1")
    pair = F.struct("a", "b", "from_a", "from_b", "free_a", "free_b", "score")
    only = best.groupBy("cls").agg(F.count("*").alias("ties"), F.first(pair).alias("pair")).where("ties = 1")
    agreed = only.groupBy("pair").count().select("pair.*", "count").where("count = 2 or a = b")
    same = F.col("a") == F.col("b")
    n = F.when(same, F.floor(F.col("free_a") / 2)).otherwise(F.least("free_a", "free_b"))
    return agreed.select("a", "b", "from_a", "from_b", n.cast("long").alias("n"), "score")


def _pair_tied(open_pairs: DataFrame, entries: DataFrame, limit: int) -> list[tuple]:
    """Pair entries of the classes that share the highest score, in order of priority.  Only the next
    ``limit`` entries of each class are looked at; it ends early where more would be needed."""
    top = open_pairs.agg(F.max("key")).collect()[0][0]
    if top is None:
        return []
    partners, free, at, score = defaultdict(set), {}, {}, {}
    for r in open_pairs.where(F.col("key") == F.lit(top)).collect():
        partners[r["a"]].add(r["b"])
        partners[r["b"]].add(r["a"])
        free |= {r["a"]: r["free_a"], r["b"]: r["free_b"]}
        at |= {r["a"]: r["from_a"], r["b"]: r["from_b"]}
        score[r["a"], r["b"]] = r["score"]
    bounds = entries.sparkSession.createDataFrame(list(at.items()), "cls long, at long")
    waiting = defaultdict(deque)
    for r in entries.join(F.broadcast(bounds), "cls").where(
            (F.col("position") >= F.col("at")) & (F.col("position") < F.col("at") + limit)).orderBy(
            "priority").collect():
        waiting[r["cls"]].append((r["priority"], r["position"]))
    runs = []
    while all(waiting[c] or not free[c] for c in free):
        heads = [(waiting[c][0][0], c) for c in free if waiting[c]]
        found = None
        for _, c in sorted(heads):
            nexts = [(waiting[d][d == c][0], d) for d in partners[c] if len(waiting[d]) > (d == c)]
            if nexts:
                found = c, min(nexts)[1]
                break
            if any(d == c and len(waiting[c]) < free[c] for d in partners[c]):
                return runs  # the class's next entry was not looked at
        if not found:
            return runs
        a, b = sorted(found)
        first, second = waiting[found[0]].popleft(), waiting[found[1]].popleft()
        (_, x), (_, y) = (first, second) if found[0] == a else (second, first)
        runs.append((a, b, min(x, y), max(x, y), 1, score[a, b]) if a == b else (a, b, x, y, 1, score[a, b]))
        free[a] -= 1
        free[b] -= 1
    return runs


def pair_queue(queue: DataFrame, config: MatchConfig, tied_entries: int = TIED_ENTRIES) -> DataFrame:
    """Split the queue into disjoint pairs: (priority, partner_priority, score), one row per entry, with
    nulls for entries left alone.

    A pair's score is that of a walk from one to the other over the whole queue.  Equal scores go to the
    pair with the lower smaller priority, then to that with the lower larger one.  No two entries that
    reach each other are both left alone.  Fails on repeated priorities."""
    check_priorities(queue, None)
    graph = QueueGraph.build(queue, config)
    numbered = dense_number(graph.entries, ["cls", "priority"], "position")
    first = numbered.groupBy("cls").agg(F.min("position").alias("first"))
    entries = numbered.join(graph.small(first), "cls").select(
        "cls", "priority", (F.col("position") - F.col("first")).alias("position"))

    # All runs found so far are kept in one table, so that the last pass has the same short plan as the first.
    pairs, runs = store_step(class_pairs(graph)), queue.sparkSession.createDataFrame([], RUNS)
    while True:
        left = _open_pairs(pairs, _free(graph.classes, runs), graph)
        found = store_step(_mutual(left))
        if found.isEmpty():
            tied = _pair_tied(left, entries, tied_entries)
            if not tied:
                return _partners(entries, runs, graph)
            found = queue.sparkSession.createDataFrame(tied, RUNS)
        runs = store_step(runs.unionByName(found).coalesce(RUN_PARTITIONS))


def _partners(entries: DataFrame, runs: DataFrame, graph: QueueGraph) -> DataFrame:
    """Every entry with its partner, from the stretches of paired entries."""
    # Entries paired within their class stand side by side.
    inside = (F.col("a") == F.col("b")) & (F.col("from_a") == F.col("from_b"))
    sides = runs.select(
        F.struct("a", "from_a", "b", "from_b").alias("run"), "score", inside.alias("inside"), F.inline(F.when(
            inside, F.array(F.struct(F.col("a").alias("cls"), F.col("from_a").alias("lo"),
                                     (F.col("n") * 2).alias("length")))
        ).otherwise(F.array(*(F.struct(F.col(c).alias("cls"), F.col(f"from_{c}").alias("lo"),
                                       F.col("n").alias("length")) for c in ("a", "b"))))))
    place = F.col("position") - F.col("lo")
    within = (F.col("e.cls") == F.col("s.cls")) & (place >= 0) & (place < F.col("length"))
    placed = entries.alias("e").join(graph.small(sides).alias("s"), within, "left").select(
        "priority", "run", "score", F.when(F.col("inside"), F.floor(place / 2)).otherwise(place).alias("at"))
    paired = placed.where("run is not null").groupBy("run", "at").agg(
        F.min("priority").alias("x"), F.max("priority").alias("y"), F.first("score").alias("score"))
    both = F.array(F.struct(F.col("x").alias("priority"), F.col("y").alias("partner_priority")),
                   F.struct(F.col("y").alias("priority"), F.col("x").alias("partner_priority")))
    return paired.select(F.inline(both), "score").unionByName(
        placed.where("run is null").select("priority", "score"), allowMissingColumns=True)
