"""Removing passages that an earlier document already has, by seed and extend.

A passage is a window of consecutive words.  Winnowing picks from every window one short anchor
(the run of a few words with the lowest hash), so equal windows always share their anchor, and only
about a fifth of the positions are anchors.  Anchors that occur more than once are the seeds, kept as
a bit map of bounded size (where it errs, it lets more through).  Each seed is extended in both
directions to all windows that picked it, documents are joined on these windows, and adjoining matches
merge into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import as_long, join_checked, mix, text_slices, with_row_keys, word_hashes
from lobbyrank.session import cut_lineage

ANCHOR_WORDS = 5
MAP_BITS = 27


def _anchors(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """For the windows of all texts: where they start, the anchor each picks (place and hash), the
    texts' word offsets, and the hashes of the short runs of words at all places."""
    size = min(ANCHOR_WORDS, window)
    words, offsets = word_hashes(texts)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.flatnonzero(np.arange(len(words)) + window <= ends)
    short = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        short = mix(short + words[i:i + len(short)])
    lowest, anchor = short[at], at.copy()
    for i in range(1, window - size + 1):
        other = short[at + i]
        lower = other < lowest
        lowest[lower] = other[lower]
        anchor[lower] = at[lower] + i
    return at, anchor, lowest, offsets, short


def repeated_anchors(docs: DataFrame, window: int) -> tuple[np.ndarray, int]:
    """A bit map of the anchors that occur more than once, by the leading bits of their hash, and how
    many bits that are."""
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, anchor, lowest, _, _ = _anchors(batch["text"], window)
            yield pa.RecordBatch.from_arrays(
                [as_long(lowest[np.diff(anchor, prepend=-1) != 0])], ["anchor"])

    common = cut_lineage(docs.mapInArrow(anchors, "anchor long").groupBy("anchor").count()
                         .where("count > 1").select("anchor"))
    bits = min(MAP_BITS, max(16, (16 * common.count()).bit_length()))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << bits - 3, np.uint8)
        for batch in batches:
            place = batch["anchor"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            np.bitwise_or.at(found, place >> np.uint64(3),
                             np.left_shift(1, place & np.uint64(7), dtype=np.uint8, casting="unsafe"))
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["map"])

    maps = common.coalesce(8).mapInArrow(mark, "map binary").rdd
    empty = np.zeros(1 << bits - 3, np.uint8)
    return maps.map(lambda r: np.frombuffer(r["map"], np.uint8)).treeAggregate(
        empty, np.bitwise_or, np.bitwise_or), bits


def repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """The maximal runs of words that repeat a document with a smaller doc_id: (doc_id, spans), with
    spans an array of (start, end) word positions, end exclusive, each at least ``window`` long and
    made of windows found in some such document.  Documents without repeats have no row."""
    docs = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks, bits = repeated_anchors(docs, window)
    marks = docs.sparkSession.sparkContext.broadcast(marks)
    size = min(ANCHOR_WORDS, window)

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            at, _, lowest, offsets, short = _anchors(batch["text"], window)
            place = lowest >> np.uint64(64 - bits)
            at = at[marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0]
            whole = np.zeros(len(at), np.uint64)
            for i in [*range(0, window - size, size), window - size]:
                whole = mix(whole + short[at + i])
            doc = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [as_long(whole), batch["doc_id"].take(pa.array(doc)),
                 pa.array((at - offsets[doc]).astype(np.int32))], ["window", "doc_id", "start"])

    extended = docs.mapInArrow(extend, "window long, doc_id long, start int")
    earliest = extended.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where(
        "earliest < latest").select("window", "earliest")
    repeats = extended.join(earliest, "window").where("earliest < doc_id")

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = []
            for starts in batch["starts"]:
                s = np.unique(starts.values.to_numpy())
                cut = np.flatnonzero(np.diff(s) > window)
                spans.append([{"start": a, "end": b + window} for a, b in
                              zip(s[np.append(0, cut + 1)].tolist(), s[np.append(cut, -1)].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts")).mapInArrow(
        merge, "doc_id long, spans array<struct<start:int,end:int>>")


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts in a document
    with a smaller doc_id.  Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the words left, joined by single spaces) and ``kept_sha256`` (of its UTF-8).

    Windows are judged on the input, not on what is left.  Null and empty texts have no words.
    Repeats within one document stay.  Rows that repeat a doc_id count as documents one after the other,
    and rows without one as the last, so that one of several equal rows keeps its words.  Other columns are
    ignored."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                for s in reversed(spans.as_py() or []):
                    del words[s["start"]:s["end"]]
                left = b" ".join(words)
                rows.append((n, n - len(words), left.decode(), hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    docs = with_row_keys(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "row")
    spans = cut_lineage(repeated_spans(docs.select(F.col("row").alias("doc_id"), "text"), window))
    spans = spans.withColumnRenamed("doc_id", "row")
    return join_checked(docs, spans, "row", "left").drop("row").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
