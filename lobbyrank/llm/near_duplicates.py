"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal sets are one class, so
copies cost one row.  Each class gets a MinHash signature, which is sorted in several orders (the
trees of the forest).  In a sorted order the rows nearest to a document share the longest prefix
of its signature, so neighbours that share at least the first four values are candidates: a crowded
region is followed deeper than a sparse one, with no depth to set.  Candidates whose signatures
agree far less than the threshold are dropped, the rest are confirmed on the full shingle sets.
Confirmation runs twice: first each document's strongest candidate with a smaller id, whose links
form trees, then only the candidates that connect different trees.

The forest finds most links but not all: in a crowded region a document's true partners may never be
among its neighbours.  What is left between different groups is therefore found exactly.  With all
shingles in one order, rare ones first, two sets can only be similar enough if they share a shingle
near the start of both, so only pairs with such a shingle are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import as_long, join_checked, mix, text_slices, word_hashes
from lobbyrank.llm.components import connected_components, forest_roots
from lobbyrank.session import cut_lineage

TREES = 24
NEIGHBOURS = 8  # rows before a document in a sorted order that are its candidates
MEMBERS_BROADCAST = 100_000  # rows of four numbers; the driver holds several copies of them
COUNTERS = 1 << 20  # counts of shingles by hash; they only set the order in which sets are compared
_LANES = 4  # signature values of 16 bits in one long
_SEEDS = mix(np.arange(1, 2 * TREES * _LANES + 1, dtype=np.uint64)).astype(np.uint32)
_XOR, _TIMES = _SEEDS[::2], _SEEDS[1::2] | np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.  A text with fewer words than a shingle has its
    whole word sequence as its one shingle; a text without words has none."""
    hashes, offsets = word_hashes(texts, lower=True)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i] = mix(rolled[:len(hashes) - i] + hashes[i:] + np.uint64(i))
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        else:
            short = np.uint64(0)
            for h in hashes[a:b]:
                short = mix(np.array([short]) + h)[0]
            yield np.full(int(b > a), short)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits each, four to a number."""
    low = np.full(TREES * _LANES, 0xFFFFFFFF, np.uint32)
    small = (shingles >> np.uint64(20)).astype(np.uint32)
    for at in range(0, len(small), 2048):
        low = np.minimum(low, (((small[at:at + 2048, None] ^ _XOR) * _TIMES)).min(axis=0))
    return (mix(low.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16).view(np.uint64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each value of the shingles' lowest bits, 64 to a number: at least two bits a
    shingle, and a power of two of them, so that a longer bitmap can be folded to a shorter one."""
    bits = np.zeros(max(256, 1 << int(2 * len(shingles)).bit_length()), np.uint8)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _sketch(words: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            with np.errstate(over="ignore"):
                sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                more = np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64)
            signatures = np.concatenate([signature(s) for s in sets]).view(np.int64)
            bits = [bitmap(s) for s in sets]
            ends = np.cumsum([0] + [len(b) for b in bits]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), as_long(sums),
                 as_long(more), pa.ListArray.from_arrays(
                     np.arange(0, len(signatures) + 1, TREES, dtype=np.int32), signatures),
                 pa.ListArray.from_arrays(ends, np.concatenate(bits))],
                ["doc_id", "n_shingles", "sum1", "sum2", "signature", "bits"])
    return sketch


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a row and the nearest before it with the same tree and first values, and their shared
    depth; also the first and last rows themselves (b null), to pair across partitions."""
    part = TaskContext.get().partitionId()
    kept: list[np.ndarray] = [np.empty(0, np.int64)] * 4
    head: list[np.ndarray] | None = None
    names = ["part", "tree", "first", "rest", "a", "b", "depth"]

    def edge(rows: list[np.ndarray]) -> pa.RecordBatch:
        n = len(rows[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part, np.int64)), *map(pa.array, rows), pa.nulls(n, pa.int64()),
             pa.array(np.zeros(n, np.int64))], names)

    for batch in batches:
        new = [batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
               for c in ("tree", "first", "rest", "doc_id")]
        rows = [np.concatenate(x) for x in zip(kept, new)]
        old = len(kept[0])
        if head is None or len(head[0]) < NEIGHBOURS:
            head = [x[:NEIGHBOURS] for x in rows]
        for back in range(1, NEIGHBOURS + 1):
            later = np.arange(max(old, back), len(rows[0]))
            tree, first, rest, doc = ((x[later], x[later - back]) for x in rows)
            same = (tree[0] == tree[1]) & (first[0] == first[1])
            differ = (rest[0] ^ rest[1])[same].view(np.uint64)
            depth = 4 + sum((differ < np.uint64(1 << s)).astype(np.int64) for s in (48, 32, 16, 0))
            n = int(same.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int64)), *(pa.array(x[0][same]) for x in
                                                         (tree, first, rest)),
                 pa.array(np.minimum(*doc)[same]), pa.array(np.maximum(*doc)[same]),
                 pa.array(depth)], names)
        kept = [x[-NEIGHBOURS:] for x in rows]
    if head is not None:
        yield edge(head)
        yield edge(kept)


def forest_candidates(classes: DataFrame) -> DataFrame:
    """Candidate pairs (a, b, strength) of rows (doc_id, signature), a < b.  Rows are sorted within
    range partitions, so a region of any size is spread over tasks; the rows at partition borders
    (a few each) are paired in a second step."""
    trees = classes.select("doc_id", F.posexplode("signature").alias("tree", "first"),
                           "signature").select(
        "tree", "first",
        F.expr(f"signature[(tree + 1) % {TREES}]").alias("rest"), "doc_id")
    order = ["tree", "first", "rest", "doc_id"]
    found = cut_lineage(
        trees.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_neighbours, "part long, tree long, first long, rest long, a long, b long, "
                                 "depth long"))
    edges = found.where("b is null").select("tree", "first", "rest", "a").distinct()
    across = edges.coalesce(1).sortWithinPartitions("tree", "first", "rest", "a").select(
        "tree", "first", "rest", F.col("a").alias("doc_id")).mapInArrow(
        _neighbours, found.schema)
    pairs = found.where("b is not null").union(across.where("b is not null"))
    return pairs.where("a < b").groupBy("a", "b").agg(F.sum("depth").alias("strength"))


def likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Keep the pairs whose signatures agree in at least the share ``least`` of their values."""
    s = classes.select("doc_id", "signature")
    lanes = " + ".join(f"int((x & {0xFFFF << 16 * i if i < 3 else -1 << 48}L) = 0)" for i in range(4))
    agree = f"aggregate(zip_with(sa, sb, (x, y) -> x ^ y), 0, (n, x) -> n + {lanes})"
    return (pairs.join(s.toDF("a", "sa"), "a").join(s.toDF("b", "sb"), "b")
            .where(F.expr(agree) >= least * TREES * _LANES).drop("sa", "sb"))


def confirm(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard similarity of at least ``percent``,
    with all columns of ``pairs``."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(shingle_sets(batch["text"], words))
            ends = np.cumsum([0] + [len(s) for s in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(ends, as_long(np.concatenate(found)))],
                ["doc_id", "shingles"])

    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    full = join_checked(documents.select("doc_id", "text"), ids, "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    full = cut_lineage(full)
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select(pairs.columns))


def _shingle_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall to each of ``COUNTERS`` hash values."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in text_slices(batches):
            found = np.concatenate(list(shingle_sets(batch["text"], words)))
            np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    counts = documents.select("text").mapInArrow(count, "counts binary").rdd
    return counts.map(lambda r: np.frombuffer(r["counts"], np.uint32)).treeReduce(np.add)


def remaining_pairs(documents: DataFrame, groups: DataFrame, sizes: DataFrame, words: int,
                    percent: int) -> DataFrame:
    """All pairs (a, b, group_a, group_b) of documents of different ``groups`` (doc_id, group) that
    can have a Jaccard similarity of at least ``percent`` / 100, and some that don't.  ``sizes`` has
    ``n_shingles`` and ``bits`` of each doc_id.

    Sets of x and y shingles are similar enough if they share at least
    percent * (x + y) / (100 + percent).  The first shingle they share must have as many from there
    on in both sets."""
    members = join_checked(documents, groups, "doc_id", "inner")
    counts = np.zeros(COUNTERS, np.uint32) if groups.isEmpty() else _shingle_counts(members, words)

    def starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, left, rows = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                n = len(shingles)
                first = n - -(-percent * n // 100) + 1 if n else 0
                often = counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                found.append(shingles[np.argsort(often, kind="stable")[:first]])
                left.append(n - np.arange(len(found[-1])))
                rows.append(len(found[-1]))
            row = np.repeat(np.arange(batch.num_rows), rows)
            size = np.repeat([x[0] if len(x) else 0 for x in left], rows)
            yield pa.RecordBatch.from_arrays(
                [as_long(np.concatenate(found)), batch["doc_id"].take(pa.array(row)),
                 batch["group"].take(pa.array(row)), pa.array(size.astype(np.int64)),
                 pa.array(np.concatenate(left).astype(np.int64))],
                ["shingle", "doc_id", "group", "size", "left"])

    shingles = members.select("doc_id", "text", "group").mapInArrow(
        starts, "shingle long, doc_id long, group long, size long, left long")
    # The smaller set of a pair shares a shingle that is this early in it.
    early = F.expr(f"left * {100 + percent} >= {2 * percent} * size")
    shared = cut_lineage(shingles.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.max(early).alias("early"))
        .where("early and low <> high").select("shingle"))
    rows = cut_lineage(join_checked(shingles, shared, "shingle", "inner").withColumn("early", early))
    # Members of a shingle's largest group are never paired with each other.
    largest = rows.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"))
    rows = cut_lineage(rows.join(largest, "shingle").withColumn("main", F.expr("group = largest"))
                       .drop("largest"))
    x, y = (rows.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in rows.columns[1:]))
            for s in "xy")
    fits = F.expr(f"group_x <> group_y and size_x <= size_y and "
                  f"least(left_x, left_y) * {100 + percent} >= {percent} * (size_x + size_y)")
    pairs = x.where("early_x and not main_x").join(y, "shingle").where(fits).union(
        x.where("early_x and main_x").join(y.where("not main_y"), "shingle").where(fits))
    pairs = pairs.select(F.col("doc_id_x").alias("a"), F.col("doc_id_y").alias("b"),
                         F.col("group_x").alias("group_a"), F.col("group_y").alias("group_b")).distinct()
    # A bit that only one set has stands for at least one shingle that only that set has.
    only = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x & ~y)), 0, (n, x) -> n + x)"
    most = f"least(na - {only.format('ba', 'bb')}, nb - {only.format('bb', 'ba')})"
    # The set of a is never the larger one.
    folded = F.expr("if(size(ba) = size(bb), bb, transform(ba, (x, i) -> aggregate("
                    "sequence(i, size(bb) - 1, size(ba)), 0L, (n, k) -> n | bb[k])))")
    return cut_lineage(
        pairs.join(sizes.toDF("a", "na", "ba"), "a").join(sizes.toDF("b", "nb", "bb"), "b")
        .withColumn("bb", folded)
        .where(F.expr(f"{most} * {100 + percent} >= {percent} * (na + nb)"))
        .select("a", "b", "group_a", "group_b"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.  Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (the smallest doc_id of its group) and
    ``kept`` (whether it is that document).

    Null and empty texts have no shingles and are groups of their own.  Other columns are ignored.
    Rows that repeat a doc_id are each returned; a null doc_id is returned as a group of its own.  An
    empty table gives an empty one."""
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = cut_lineage(docs.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, sum1 long, sum2 long, "
                        "signature array<long>, bits array<long>"))
    key = ["n_shingles", "sum1", "sum2"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = cut_lineage(usable.groupBy(*key).agg(F.min("doc_id").alias("class_id"),
                                                  F.min_by("signature", "doc_id").alias("signature"),
                                                  F.min_by("bits", "doc_id").alias("bits")))
    classes = firsts.select(F.col("class_id").alias("doc_id"), "signature")

    near = cut_lineage(likely(forest_candidates(classes), classes, percent / 100 - 0.19))
    strongest = near.groupBy("b").agg(F.max_by("a", F.struct("strength", -F.col("a"))).alias("a"))
    # Every document has at most one confirmed link to a smaller id, so these links form trees.
    tree = forest_roots(cut_lineage(confirm(docs, strongest.select("a", "b"), words, percent)))
    open_pairs = cut_lineage(
        near.select("a", "b").join(tree.toDF("a", "root_a"), "a", "left")
        .join(tree.toDF("b", "root_b"), "b", "left")
        .withColumns({f"root_{x}": F.coalesce(f"root_{x}", x) for x in "ab"})
        .where("root_a <> root_b").join(strongest.select("a", "b"), ["a", "b"], "left_anti"))
    links = confirm(docs, open_pairs, words, percent).select("root_a", "root_b").distinct()
    groups = cut_lineage(connected_components(links.toDF("a", "b"))).toDF("root", "group")
    member = cut_lineage(
        firsts.drop("signature", "bits").join(tree.toDF("class_id", "root"), "class_id", "left")
        .withColumn("root", F.coalesce("root", "class_id")).join(groups, "root", "left")
        .select(*key, "class_id", F.coalesce("group", "root").alias("group")))

    rest = remaining_pairs(docs, member.select(F.col("class_id").alias("doc_id"), "group"),
                           firsts.select(F.col("class_id").alias("doc_id"), "n_shingles", "bits"),
                           words, percent)
    links = confirm(docs, rest, words, percent).select("group_a", "group_b").distinct()
    joined = cut_lineage(connected_components(links.toDF("a", "b"))).toDF("group", "component_id")
    member = member.join(joined, "group", "left").select(
        *key, F.coalesce("component_id", "group").alias("component_id"))
    result = join_checked(sketches.drop("signature", "bits"), cut_lineage(member), key, "left",
                          max_rows=MEMBERS_BROADCAST)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
