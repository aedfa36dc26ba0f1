"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the same byte, the text
falls into groups: the smallest stretches that both write in whole tokens.  A group is found by pointer
jumping: every token points to the token of the other side that holds its last byte and so reaches
farthest right, and doubling the pointers leads all tokens of a group to its last one.

Neither tokenizer joins a word to the space or line break after it, so a text is aligned piece by piece
(white space and the word behind it), and each worker aligns a repeated piece once.  How often two
tokens overlap in the whole corpus is counted over pieces too, then summed by Spark."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from lobbyrank.llm.common import text_slices
from lobbyrank.llm.token_files import SPLIT, Encoder
from lobbyrank.session import cut_lineage

# Token pairs (24 bytes each) that every task may hold; beyond it, documents are joined with them.
HELD_PAIRS = 4_000_000
# Letters of remembered pieces, each counted with 40 more for what is kept about it.
REMEMBERED = 36_000_000
PAIR = 1 << 32  # a pair of ids as one number: a * PAIR + b

_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def pieces(text: str) -> list[str]:
    """A text cut before each space or line break that follows a visible character.  A piece's one
    leading space is left out; a text starts as if after a space."""
    if " ".join(text.split()) == text.replace("\n", " "):  # no wider or other white space
        return text.replace("\n", " \n").split(" ")
    cut = _CUT.split(" " + text)
    return [p if p[1:2].isspace() or p[0] != " " else p[1:] for p in cut]


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, numbered by the group's last token, from the bytes at
    which tokens end.  Both sides end at the same last byte."""
    n = len(a_ends)
    ends = np.concatenate([a_ends, b_ends])
    farthest = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    # A token of the second side that nothing passes is the last of its group.
    last = np.flatnonzero(ends[farthest[n:]] == b_ends) + n
    farthest[last] = last
    while True:
        jumped = farthest[farthest]
        if np.array_equal(jumped, farthest):
            return farthest[:n], farthest[n:]
        farthest = jumped


def links_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as positions on the first and on the second side."""
    a_starts = np.concatenate([[0], a_ends[:-1]])
    first = np.searchsorted(b_ends, a_starts, side="right")
    counts = np.searchsorted(b_ends, a_ends) - first + 1
    a = np.repeat(np.arange(len(a_ends)), counts)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + first[a]


class Rows:
    """Rows of numbers that are added to at the end."""

    def __init__(self, *shape: int):
        self.all, self.size = np.zeros((1024, *shape), np.int64), 0

    def add(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.all):
            grown = np.zeros((2 * (self.size + len(more)), *self.all.shape[1:]), np.int64)
            grown[:self.size] = self.all[:self.size]
            self.all = grown
        self.all[self.size:self.size + len(more)] = more
        self.size += len(more)

    @property
    def rows(self) -> np.ndarray:
        return self.all[:self.size]


class Aligner:
    """Aligns pieces of text and remembers them.  ``index`` gives a piece's number, ``counts`` its
    numbers of tokens, groups and links, ``links`` its pairs of token ids from ``link_at`` on, and
    ``written`` its groups as text.  A piece that one side can't write back has -1 tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_bpe)
        own = json.loads(self.a.to_str())
        octet = {**{chr(i): i for i in range(256)}, **{chr(c): b for b, c in Encoder.LETTERS.items()}}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in own["model"]["vocab"].items():
            if i not in {t["id"] for t in own["added_tokens"]} and set(token) <= octet.keys():
                self.a_bytes[i] = bytes(map(octet.__getitem__, token))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        split = own["pre_tokenizer"] or {}
        self.by_piece = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not any(
            re.search(rb"[^\s][ \n]", p) for p in self.b_bytes)
        # Where merged tokens are numbered in the order of merging, another encoder does the same faster.
        merged = [self.a.token_to_id("".join(m if isinstance(m, list) else m.split(" ")))
                  for m in own["model"]["merges"]]
        self.fast_a = Encoding(
            "pieces", pat_str=SPLIT.pattern, special_tokens={},
            mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t},
        ) if self.by_piece and not own["normalizer"] and merged == sorted(merged) else None
        self.first = self.b.encode("x")
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.clear()

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides for consecutive parts of a text."""
        text = "".join(parts)
        a = self.fast_a.encode_ordinary(text) if self.fast_a else self.a.encode(
            text, add_special_tokens=False).ids
        if not self.by_piece:
            return np.array(a, np.int64), np.array(self.b.encode(text[1:]), np.int64)
        # The second side is faster on short texts; each starts with the same first word.
        runs = ["x" + "".join(parts[i:i + 300]) for i in range(1, len(parts), 300)]
        found = self.b.encode(runs)
        return np.array(a, np.int64), np.array(
            self.first + [i for ids in found for i in ids[len(self.first):]], np.int64)

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.written: list[str] = []
        self.counts, self.links, self.link_at, self.size = Rows(4), Rows(), Rows(), 0
        self.link_at.add(np.zeros(1, np.int64))
        self.scored: tuple[str, Rows] = ("", Rows(2))

    def cut(self, text: str) -> list[str]:
        return pieces(text) if self.by_piece else [" " + text if text[:1].isspace() else text]

    def learn(self, new: Iterable[str]) -> None:
        """Align pieces not seen before."""
        # White space at the end of a text is read otherwise than before a word: one by one.
        whole, alone = [], []
        for p in new:
            (alone if p[-1:].isspace() or not p or not self.by_piece else whole).append(p)
        runs = [whole] * bool(whole) + [[p] for p in alone]
        for keys, counts, links, written in (x for run in runs for x in self._align(run)):
            self.index.update(zip(keys, range(len(self.index), len(self.index) + len(keys))))
            self.counts.add(counts)
            self.link_at.add(self.links.size + np.cumsum(counts[:, 3]))
            self.links.add(links)
            self.written += written
            self.size += sum(map(len, keys)) + 40 * len(keys)

    def _align(self, keys: list[str]) -> list[tuple]:
        """Align pieces in one go, as one text behind an invented first word."""
        parts = [" x", *(k if k[:1].isspace() else " " + k for k in keys)]
        if not self.by_piece:  # whole texts, one at a time
            parts = ["", parts[1]]
        text = "".join(parts)
        data = text.encode()
        a, b = self._encode(parts)
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data or b"".join(
                map(self.b_bytes.__getitem__, b.tolist())) != data:
            if len(keys) == 1:
                return [(keys, np.array([[-1, 0, 0, 0]]), np.zeros(0, np.int64), [""])]
            half = len(keys) // 2
            return self._align(keys[:half]) + self._align(keys[half:])

        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_group, b_group = groups_of(a_ends, b_ends)
        x, y = links_of(a_ends, b_ends)
        # Where each piece ends, the first word included, in bytes and from there in tokens and links.
        ends = np.cumsum([len(p.encode()) for p in parts]) if len(data) > len(text) else np.cumsum(
            [len(p) for p in parts])
        a_at, b_at = (np.searchsorted(e, ends, side="right") for e in (a_ends, b_ends))
        last = np.concatenate([[0], np.cumsum(b_group == np.arange(len(b)) + len(a))])
        counts = np.stack([np.diff(a_at), np.diff(b_at), np.diff(last[b_at]),
                           np.diff(np.searchsorted(x, a_at))], axis=1)
        links = (a[x] * PAIR + b[y])[np.searchsorted(x, a_at[0]):]
        return [(keys, counts, links, self._write(a, b, a_group, b_group, a_at, b_at))]

    @staticmethod
    def _write(a, b, a_group, b_group, a_at, b_at) -> list[str]:
        """Each piece's groups, as ``a1,a2|b1;a3|b2,b3``."""
        def joined(ids: np.ndarray, group: np.ndarray, at: int) -> tuple[list[str], np.ndarray]:
            words, starts = list(map(str, ids[at:].tolist())), np.flatnonzero(np.diff(group[at:], prepend=-1))
            if len(starts) == len(words):
                return words, starts
            bounds = [*starts.tolist(), len(words)]
            return [words[i] if j == i + 1 else ",".join(words[i:j])
                    for i, j in zip(bounds, bounds[1:])], starts

        left, starts = joined(a, a_group, a_at[0])
        right, _ = joined(b, b_group, b_at[0])
        both = [f"{x}|{y}" for x, y in zip(left, right)]
        bounds = np.searchsorted(starts, a_at - a_at[0]).tolist()
        return [";".join(both[i:j]) for i, j in zip(bounds, bounds[1:])]

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts by number, and where each text's pieces start (one more entry than
        texts).  Empty texts have none."""
        cut = [self.cut(t) if t else [] for t in texts]
        found = [p for c in cut for p in c]
        numbers = list(map(self.index.get, found))
        if None in numbers:
            new = [i for i, n in enumerate(numbers) if n is None]
            self.learn({found[i] for i in new})
            for i in new:
                numbers[i] = self.index[found[i]]
        return (np.array(numbers, np.int64),
                np.concatenate([[0], np.cumsum([len(c) for c in cut], dtype=np.int64)]))

    def scores(self, pairs: tuple[str, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Each piece's number of links that are their second token's most frequent, and the sum of
        its links' counts, by a table of pairs: (name, sorted pairs, counts, whether most frequent)."""
        name, keys, counts, best = pairs
        if self.scored[0] != name:
            self.scored = (name, Rows(2))
        known = self.scored[1]
        if known.size < self.counts.size:
            starts = self.link_at.rows[known.size:]
            at = np.searchsorted(keys, self.links.rows[starts[0]:])
            at[at == len(keys)] = 0  # pieces of other texts may have other pairs
            known.add(_sums(np.stack([best[at], counts[at]], axis=1), starts - starts[0]))
        return known.rows


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    return Aligner(byte_bpe, piece_bpe)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, from each start to the next; empty stretches give zeros."""
    total = np.zeros((len(values) + 1, values.shape[1]), np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return np.diff(total[starts], axis=0)


def _unwritable(aligner: Aligner, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each text holds a piece that a tokenizer can't write back."""
    return _sums((aligner.counts.rows[found, :1] < 0).astype(np.int64), starts)[:, 0] > 0


def count_pairs(documents: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """How often tokens of both sides overlap in all texts: (pair, count, best), where ``best`` is 1 if
    no other pair of the same second token is more frequent.  Each task adds up its own texts first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, piece_bpe)
        seen = np.zeros(0, np.int64)

        def summed() -> pa.RecordBatch:
            times = np.repeat(seen, np.diff(aligner.link_at.rows[:len(seen) + 1]))
            pairs, at = np.unique(aligner.links.rows[:len(times)][times > 0], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, times[times > 0])
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "count"])

        for batch in text_slices(batches):
            if aligner.size > REMEMBERED:
                yield summed()
                aligner.clear()
                seen = np.zeros(0, np.int64)
            found, starts = aligner.numbers(batch["text"].fill_null("").to_pylist())
            written = np.repeat(~_unwritable(aligner, found, starts), np.diff(starts))
            more = np.bincount(found[written], minlength=aligner.counts.size)
            more[:len(seen)] += seen
            seen = more
        yield summed()

    pairs = documents.select(F.col("text").cast("string")).mapInArrow(count, "pair long, count long")
    totals = pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % PAIR))
    return totals.select("pair", "count", (F.col("count") == most).cast("int").alias("best"))


def align_tokenizers(documents: DataFrame, byte_bpe: str, piece_bpe: str,
                     held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Align a byte-level BPE (A, a file of the tokenizers library) with a sentencepiece model (B) over
    whole texts, both started with a space.  Returns one row per document:

    * ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping pairs of tokens);
    * ``n_best``: links whose pair is the most frequent of its B token in all documents, ties included;
    * ``count_sum``: how often the links' pairs occur in all documents, summed over links;
    * ``groups_sha256``: SHA-256 of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or can't be written back from either side's tokens have zeros and an
    empty hash, and don't count.  Repeated rows are rows of their own; a null doc_id stays null.  An
    empty table gives an empty one.  Both paths must be ones that executors can open.

    Up to ``held_pairs`` counted pairs are sent to every task.  Beyond that, each document's pairs are
    joined with them instead."""
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = cut_lineage(count_pairs(rows, byte_bpe, piece_bpe))
    held = None
    if counted.count() <= held_pairs:
        table = counted.orderBy("pair").toArrow()
        held = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "count", "best")])
        name = uuid.uuid4().hex

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, piece_bpe)
        for batch in text_slices(batches):
            if aligner.size > REMEMBERED:
                aligner.clear()
            found, starts = aligner.numbers(batch["text"].fill_null("").to_pylist())
            keep = ~_unwritable(aligner, found, starts) & (np.diff(starts) > 0)
            counts = _sums(aligner.counts.rows[found], starts) * keep[:, None]
            at, words = starts.tolist(), list(map(aligner.written.__getitem__, found.tolist()))
            hashes = [hashlib.sha256(";".join(words[i:j]).encode()).hexdigest() if k else ""
                      for i, j, k in zip(at, at[1:], keep.tolist())]
            out = {"doc_id": batch["doc_id"], **{c: counts[:, i] for i, c in enumerate(_COUNTS)}}
            if held:
                scores = _sums(aligner.scores((name, *held.value))[found], starts) * keep[:, None]
                out |= {"n_best": scores[:, 0], "count_sum": scores[:, 1]}
            else:
                out["pairs"] = pa.array([_pairs(aligner, found[i:j]) if k else []
                                         for i, j, k in zip(at, at[1:], keep.tolist())], pair_counts)
            yield pa.RecordBatch.from_pydict(out | {"groups_sha256": hashes})

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    pair_counts = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))
    if held:
        return rows.mapInArrow(
            align, f"doc_id long, {counts}, n_best long, count_sum long, groups_sha256 string")
    found = cut_lineage(rows.mapInArrow(
        align, f"doc_id long, {counts}, pairs array<struct<pair: long, n: long>>, groups_sha256 string")
        .withColumn("__row", F.monotonically_increasing_id()))
    sums = found.select("__row", F.inline("pairs")).join(counted, "pair").groupBy("__row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return found.join(sums, "__row", "left").select(
        "doc_id", *_COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")


def _pairs(aligner: Aligner, found: np.ndarray) -> list[dict]:
    """The pairs of a text's links with their numbers."""
    at = aligner.link_at.rows
    links = [aligner.links.rows[at[i]:at[i + 1]] for i in found.tolist()]
    pairs, n = np.unique(np.concatenate(links), return_counts=True)
    return [{"pair": p, "n": k} for p, k in zip(pairs.tolist(), n.tolist())]
