"""Finding benchmark items in documents, reworded ones included, by latent semantic retrieval.

Documents are read as overlapping passages.  Three passes over them count the benchmark's
terms, decompose the TF-IDF matrix of all passages (a randomised SVD whose products are
summed over tasks), and compare each passage with every item by cosine in the latent space.  What is
similar enough is checked word by word.  Items longer than a passage are also compared in parts of
its length, since a passage holds too little of them to resemble the whole.  In the check, the longest common subsequence must cover most of the item,
and most of its answer.  Exact copies, of short items too, are found by their rarest word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import PUNCTUATION, WHITESPACE, text_slices, word_hashes
from lobbyrank.llm.latent import range_basis, unit

STEP = 16  # passages are two steps long and start at every step
RANK = 160
COMMON_SHARE = 0.005  # words at more of the passages than this tell little
SIMILAR = 0.55
COVERED = 0.7
ANSWER_COVERED = 0.5
ITEMS_AT_ONCE = 20_000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), separators=WHITESPACE + PUNCTUATION)


class Terms:
    """Distinct words, numbered from 0."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        bits = max(12, int(len(self.words) * 16).bit_length())
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)  # by leading bits, to pass over most other words
        self.present[self.words >> self.shift] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        maybe = np.flatnonzero(self.present[hashes >> self.shift])
        at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        hit = self.words[at] == hashes[maybe]
        found = np.full(len(hashes), -1)
        found[maybe[hit]] = at[hit]
        return found


def passage_terms(number: np.ndarray, offsets: np.ndarray, terms: Terms) -> tuple[np.ndarray, ...]:
    """Distinct (passage, term) pairs of all passages in order, the number of passages, and the
    document and first word of each passage.  ``number`` holds the terms of all words, ``offsets`` where
    each document's begin."""
    counts = np.diff(offsets)
    steps = -(-counts // STEP)
    first = np.cumsum(steps) - steps
    doc = np.repeat(np.arange(len(counts)), steps)
    start = (np.arange(len(doc)) - first[doc]) * STEP
    known = np.flatnonzero(number >= 0)
    owner = np.searchsorted(offsets, known, side="right") - 1
    step = first[owner] + (known - offsets[owner]) // STEP
    # A word is in the passage that starts at its step and in the one before.
    before = step[step > first[owner]] - 1
    pairs = np.unique(np.concatenate([step * len(terms.words) + number[known],
                                      before * len(terms.words) + number[known][step > first[owner]]]))
    return pairs // len(terms.words), pairs % len(terms.words), len(doc), doc, start


def common_subsequence(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words of ``item`` belong to a longest common subsequence with ``text``."""
    table = np.zeros((len(item) + 1, len(text) + 1), np.int32)
    same = item[:, None] == text[None]
    for i in range(len(item)):
        table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + same[i]))
    used, i, j = np.zeros(len(item), bool), len(item), len(text)
    while i and j:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            used[i] = True
    return used


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray  # places of the answer's words in ``words``

    def parts(self) -> list[np.ndarray]:
        """The whole item and, if it is longer than a passage, parts of that length that overlap."""
        last = len(self.words) - 2 * STEP
        starts = [*range(0, last, STEP), last] if last > 0 else []
        return [self.words, *(self.words[at:at + 2 * STEP] for at in starts)]

    def leaked_into(self, text: np.ndarray) -> float:
        """The share of the item's words in the text, in order and close together, if it and the
        answer's share suffice, else 0."""
        if np.isin(self.words, text).mean() < COVERED:
            return 0.0
        used = common_subsequence(self.words, text)
        enough = used.mean() >= COVERED and used[self.answer].mean() >= ANSWER_COVERED
        return float(used.mean()) if enough else 0.0


class Verbatim:
    """Finds exact copies of items, whatever their length.  A copy holds the item's rarest term, so only
    the words around that are compared."""

    def __init__(self, items: list[Item], terms: Terms, counted: np.ndarray):
        keys = []
        for at, item in enumerate(items):
            number = terms.numbers(item.words)
            place = min(np.flatnonzero(number >= 0), key=lambda p: (counted[number[p]], p))
            keys.append((number[place], at, place, len(item.words), item.words[0], item.words[-1]))
        keys.sort(key=lambda k: k[:2])
        self.items = items
        self.term, self.item, self.place, self.length = np.array([k[:4] for k in keys], np.int64).T
        self.first, self.last = np.array([k[4:] for k in keys], np.uint64).T
        self.is_key = np.zeros(len(terms.words) + 1, bool)  # the last one for words that are no terms
        self.is_key[self.term] = True

    def copies(self, hashes: np.ndarray, offsets: np.ndarray, number: np.ndarray) -> Iterator[tuple[int, int]]:
        """(document, item) for every copy."""
        seen = np.flatnonzero(self.is_key[number])
        low, high = (np.searchsorted(self.term, number[seen], side=s) for s in ("left", "right"))
        times = high - low
        key = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
        at = np.repeat(seen, times)
        doc = np.searchsorted(offsets, at, side="right") - 1
        start, end = at - self.place[key], at - self.place[key] + self.length[key]
        fits = np.flatnonzero((start >= offsets[doc]) & (end <= offsets[doc + 1]))
        fits = fits[(hashes[start[fits]] == self.first[key[fits]]) & (hashes[end[fits] - 1] == self.last[key[fits]])]
        for i in fits.tolist():
            item = int(self.item[key[i]])
            if np.array_equal(hashes[start[i]:end[i]], self.items[item].words):
                yield int(doc[i]), item


def read_items(benchmark: DataFrame) -> list[Item]:
    """The items that have words.  The answer is the column ``answer`` where there is one and its
    words are found at the item's end or else appended, and else the last quarter of the text."""
    own = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *(["answer"] if own else [])).where(
        "item_id is not null").orderBy("item_id", "text").collect()
    items = []
    for row in rows:
        text, answer = (_words(pa.array([t or ""], pa.string()))[0]
                        for t in (row["text"], row["answer"] if own else ""))
        if len(answer) and not np.array_equal(text[-len(answer):], answer):
            text = np.concatenate([text, answer])
        if len(text):
            length = len(answer) or -(-len(text) // 4)
            items.append(Item(row["item_id"], text, np.arange(len(text) - length, len(text))))
    return items


def _summed(documents: DataFrame, part: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all texts of what ``part`` returns for some of them, combined in a tree."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in text_slices(batches):
            one = part(batch["text"])
            total = one if total is None else np.add(total, one, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sum"])

    sums = documents.select("text").mapInArrow(add, "sum binary").rdd
    return sums.map(lambda r: np.frombuffer(r["sum"])).treeReduce(np.add)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold items of ``benchmark`` (item_id, text and perhaps answer):
    one row per document and item with ``doc_id``, ``item_id`` and ``covered``, the share of the
    item's words found in order.

    Case and punctuation don't matter.  Null and empty texts, on either side, match nothing.  An item
    that repeats under one id is reported once.  Other columns are ignored.  The benchmark has to fit
    in memory: more than ``ITEMS_AT_ONCE`` items are searched in several runs."""
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and length(text) > 0")
    items = read_items(benchmark)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double")
    if docs.isEmpty():
        return found
    for at in range(0, len(items), ITEMS_AT_ONCE):
        found = found.union(_search(docs, items[at:at + ITEMS_AT_ONCE]))
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))


def _search(docs: DataFrame, items: list[Item]) -> DataFrame:
    terms = Terms(np.concatenate([i.words for i in items]))
    parts = [(at, part) for at, i in enumerate(items) for part in i.parts()]
    item_of = np.array([at for at, _ in parts])

    def frequencies(texts: pa.Array) -> np.ndarray:
        hashes, offsets = _words(texts)
        number = terms.numbers(hashes)
        passages = (-(-np.diff(offsets) // STEP)).sum()
        return np.append(np.bincount(number[number >= 0], minlength=len(terms.words)),
                         passages).astype(np.float64)

    counted = _summed(docs, frequencies)
    passages, counted = max(counted[-1], 1), counted[:-1]
    # Common words are left out, but never the rarest third of a part's words.
    telling = counted <= COMMON_SHARE * passages
    for _, part in parts:
        own = np.unique(terms.numbers(part))
        telling[own[np.argsort(counted[own], kind="stable")[:max(3, len(own) // 3)]]] = True
    weight = np.log((2 + passages) / (1 + counted[telling]))
    terms = Terms(terms.words[telling])
    verbatim = Verbatim(items, terms, counted[telling])
    width = len(terms.words)

    def latent(passage: np.ndarray, term: np.ndarray, count: int, basis: np.ndarray) -> np.ndarray:
        """The sum of the terms' rows for each passage: first terms, then second terms, and so on."""
        out = np.zeros((count, basis.shape[1]), np.float32)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        place = np.arange(len(passage)) - np.repeat(starts, np.diff(starts, append=len(passage)))
        for i in range(place.max(initial=-1) + 1):
            now = place == i
            out[passage[now]] += basis[term[now]]
        return out

    def times_gram(x: np.ndarray) -> np.ndarray:
        weighted = (weight[:, None] * x).astype(np.float32)

        def part(texts: pa.Array) -> np.ndarray:
            hashes, offsets = _words(texts)
            passage, term, count, _, _ = passage_terms(terms.numbers(hashes), offsets, terms)
            image = latent(passage, term, count, weighted).T
            return np.stack([np.bincount(term, column[passage], width) for column in image])

        return weight[:, None] * _summed(docs, part).reshape(x.shape[::-1]).T

    basis = range_basis(times_gram, width, min(RANK, width), rounds=1)
    weighted = (weight[:, None] * basis).astype(np.float32)
    known = [np.unique(terms.numbers(part)) for _, part in parts]
    vectors = unit(np.stack([weighted[k[k >= 0]].sum(axis=0) for k in known])).T

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = _words(batch["text"])
            number = terms.numbers(hashes)
            passage, term, count, doc, start = passage_terms(number, offsets, terms)
            similar = unit(latent(passage, term, count, weighted)) @ vectors >= SIMILAR
            rows = {(batch["doc_id"][d].as_py(), items[i].item_id): 1.0
                    for d, i in verbatim.copies(hashes, offsets, number)}
            at, part = np.nonzero(similar)
            if len(at):
                at, item = np.unique([at, item_of[part]], axis=1)
                for p, i in zip(at.tolist(), item.tolist()):
                    n = len(items[i].words)
                    a, b = offsets[doc[p]], offsets[doc[p] + 1]
                    text = hashes[max(a, a + start[p] - n):min(b, a + start[p] + 2 * STEP + n)]
                    if covered := items[i].leaked_into(text):
                        key = batch["doc_id"][int(doc[p])].as_py(), items[i].item_id
                        rows[key] = max(covered, rows.get(key, 0.0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in rows], pa.int64()), pa.array([k[1] for k in rows], pa.int64()),
                 pa.array(list(rows.values()), pa.float64())], ["doc_id", "item_id", "covered"])

    return docs.mapInArrow(search, "doc_id long, item_id long, covered double")
