"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of learned rotations of the centred vectors.  A code is split
into substrings of eight bits, and each block of vectors has one index per substring.  Two codes
within a Hamming radius differ little in at least one substring (pigeonhole), so probing every index
for near values finds all codes within the radius; these are ranked by their original vectors.  The
rotations are fitted on a bounded sample of vectors.  The radius is fitted on a bounded sample of queries
and their true neighbours in the whole table: in a larger table neighbours are nearer, so the radius is
smaller and a smaller share of the vectors is compared.  Every vector is indexed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lobbyrank.session import cut_lineage

SAMPLE = 4_000
TRIALS = 200  # queries whose true neighbours set the radius
RECALL = 0.97  # share of these neighbours within the radius
BLOCK = 8_192
QUERY_BLOCK = 4_096
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Learned binary codes: ``project`` maps centred vectors to one number per bit."""
    mean: np.ndarray
    project: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.project > 0, axis=1)


def fit_codes(sample: np.ndarray, rotations: int = 2, rounds: int = 15) -> Codes:
    """Rotate the principal axes so that signs lose least (iterative quantisation), from several
    random starts."""
    random = np.random.default_rng(1)
    mean = sample.mean(axis=0)
    axes = np.linalg.svd(sample - mean, full_matrices=False)[2].T
    axes = np.pad(axes, ((0, 0), (0, -axes.shape[1] % 8)))
    low, turns = (sample - mean) @ axes, []
    for _ in range(rotations):
        turn = np.linalg.qr(random.normal(size=(low.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(low.T @ np.sign(low @ turn))
            turn = left @ right
        turns.append(axes @ turn)
    return Codes(mean, np.hstack(turns))


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit numbers, one row for each place."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64).T.copy()


class BlockIndex:
    """The substring indexes of one block of codes, for one radius.  Each index lists, for every value of
    its substring, the codes near that value, as a bitmap.  Of m substrings, the first radius % m + 1 may
    differ in up to radius // m bits and the others in one fewer."""

    def __init__(self, codes: np.ndarray, radius: int):
        reach, more = divmod(radius, codes.shape[1])
        self.words, self.radius, self.places = _words(codes), radius, np.arange(codes.shape[1])
        self.near = np.stack([np.packbits(_NEAR[:, values] <= reach - (i > more), axis=1)
                              for i, values in enumerate(codes.T)])

    def within(self, code: np.ndarray) -> np.ndarray:
        """Places of all codes within the radius."""
        hit = np.bitwise_or.reduce(self.near[self.places, code])
        found = np.flatnonzero(np.unpackbits(hit, count=self.words.shape[1]))
        far = sum(np.bitwise_count(column[found] ^ own).astype(np.int32)
                  for column, own in zip(self.words, _words(code[None])[:, 0]))
        return found[far <= self.radius]


def nearest_of(vectors: np.ndarray, vector: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` largest inner products, ties to the smaller id."""
    rough, near = vectors @ vector, np.arange(len(ids))
    if len(ids) > k:
        # Matrix products round equal rows differently, so what is close to the last place stays in.
        least = np.partition(rough, -k)[-k]
        near = np.flatnonzero(~(rough < least - 1e-12 * len(vector) * np.abs(rough).max()))
    scores = (vectors[near] * vector).sum(axis=1)
    top = np.lexsort((ids[near], -scores))[:k]
    return near[top], scores[top]


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors in blocks: (ids, vectors in double precision)."""
    ids, vectors, width = [], [], None
    for batch in batches:
        for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
            ids.append(i)
            vectors.append(v.values.to_numpy().astype(np.float64))
            if len(ids) == size:
                yield np.array(ids, np.int64), np.stack(vectors)
                ids, vectors = [], []
    if ids:
        yield np.array(ids, np.int64), np.stack(vectors)


def _pack_all(rows: DataFrame, size: int) -> DataFrame:
    """The vectors of ``rows`` in blocks: (block, ids, vectors)."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _pack(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), pa.array([ids.tobytes()]),
                 pa.array([vectors.astype("f8").tobytes()])], ["block", "ids", "vectors"])

    return cut_lineage(rows.coalesce(-(-rows.count() // size) or 1).mapInArrow(
        pack, "block long, ids binary, vectors binary"))


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return (found := np.frombuffer(ids, np.int64)), np.frombuffer(vectors).reshape(len(found), -1)


def first_ranks(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest score of each query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def fit_radius(base: DataFrame, trials: list[Row], codes: Codes, k: int, most: int) -> int:
    """The least radius that holds the share ``RECALL`` of the ``k`` nearest vectors in all blocks of
    ``base`` to the queries ``trials`` (vec_id, embedding); ``most`` if they have none."""
    queries = [(r["vec_id"], np.array(r["embedding"])) for r in trials]

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids, vectors = _unpack(row["ids"], row["vectors"])
            bits = codes.encode(vectors)
            for q, vector in queries:
                near, scores = nearest_of(vectors, vector, ids, k + 1)
                far = np.bitwise_count(bits[near] ^ codes.encode(vector[None])).sum(axis=1)
                other = ids[near] != q
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(other.sum(), q)), pa.array(ids[near][other]), pa.array(scores[other]),
                     pa.array(far[other].astype(np.int64))], ["query_id", "vec_id", "score", "far"])

    found = base.mapInArrow(nearest, "query_id long, vec_id long, score double, far long")
    far = [r["far"] for r in first_ranks(found, k).select("far").collect()]
    return int(np.ceil(np.quantile(far, RECALL))) if far else most


def nearest_vectors(table: DataFrame, queries: str = "vec_id % 20 = 0", k: int = 20) -> DataFrame:
    """The ``k`` rows of ``table`` (vec_id, embedding) with the largest inner products for every row
    that meets the SQL condition ``queries``: (query_id, rank, vec_id, score), nearest first, ties to
    the smaller vec_id.  A query's own vec_id is no candidate.

    Vectors that are null, empty, zero or of a rarer length than most, or that hold null or
    non-finite parts, take no part.  Repeated rows of a vec_id count once.  Queries that find fewer
    than ``k`` codes within the radius in the whole table are compared with every vector.  An empty table
    gives no rows."""
    part = F.col("embedding").cast("array<double>")
    good = table.select(F.col("vec_id").cast("long"), part.alias("embedding")).where(
        "vec_id is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(
        F.desc("count"), "n").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return table.sparkSession.createDataFrame([], schema)
    width = lengths[0]["n"]
    good = cut_lineage(good.where(F.size("embedding") == width).dropDuplicates(["vec_id"]))
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"]
    codes = fit_codes(np.stack(sample.to_list()))

    base, asking = _pack_all(good, BLOCK), good.where(queries)
    trials = asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).collect()
    if not trials:
        return table.sparkSession.createDataFrame([], schema)
    everything = 8 * codes.encode(codes.mean[None]).shape[1]
    radius = fit_radius(base, trials, codes, k, everything)
    names = base.agg(F.collect_list("block").alias("blocks"))

    def search(asking: DataFrame, radius: int) -> DataFrame:
        """The nearest ``k`` within the radius, of each block."""
        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, index = None, None
            for row in (r for b in batches for r in b.to_pylist()):
                ids, vectors = _unpack(row["ids"], row["vectors"])
                if row["block"] != last:
                    last, index = row["block"], BlockIndex(codes.encode(vectors), radius)
                q_ids, q_vectors = _unpack(row["q_ids"], row["q_vectors"])
                out: list[tuple] = []
                for q, vector, code in zip(q_ids, q_vectors, codes.encode(q_vectors)):
                    near = index.within(code)
                    near = near[ids[near] != q]
                    if len(near):
                        top, scores = nearest_of(vectors[near], vector, ids[near], k)
                        out.append((np.full(len(top), q), ids[near[top]], scores))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     ["query_id", "vec_id", "score"])

        # Every block of queries meets every block of vectors: each gets the list of base blocks.
        pairs = _pack_all(asking, QUERY_BLOCK).select(
            F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")).join(
            F.broadcast(names)).withColumn("block", F.explode("blocks")).drop("blocks").join(base, "block")
        return pairs.repartition("block", "q_ids").mapInArrow(
            compare, "query_id long, vec_id long, score double")

    found = cut_lineage(first_ranks(search(asking, radius), k))
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(
        F.col("count") >= min(k, good.count() - 1)).select("vec_id")
    few = cut_lineage(asking.join(enough, "vec_id", "left_anti"))
    if not few.isEmpty():
        found = found.join(few.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            first_ranks(search(few, everything), k))
    return found.select("query_id", "rank", "vec_id", "score")
