"""Scoring document quality by the votes of similar labelled documents.

A document is described by its hashed three-byte sequences and its repeated words, weighted by TF-IDF
and projected to a few latent directions.  The latent vectors of a bounded sample of labelled documents are sent to every
task, which compares each of its documents with all of them in blocks of exact cosine products.  The
most similar ones vote with weights that grow with their similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked, text_slices, word_hashes
from lobbyrank.llm.latent import range_basis, unit
from lobbyrank.session import cut_lineage

SEQUENCES = 4_096
PARTS = 32
RANK = 48
LABELLED = 2_000  # labelled documents of each class, at most
VOTERS = 15
_ROWS = 256


def text_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of counts: hashed three-byte sequences, then for each of ``PARTS`` equal parts
    of the text the words that repeat the word before them."""
    hashes, offsets = word_hashes(texts)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    block = []
    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.uint32)
        code = (data[:-2] * 65_536 + data[1:-1] * 256 + data[2:]) * np.uint32(2_654_435_761)
        a, b = offsets[i], offsets[i + 1]
        own = again[np.searchsorted(again, a + 1):np.searchsorted(again, b)]
        block.append(np.concatenate([
            np.bincount(code >> np.uint32(20), minlength=SEQUENCES),
            np.bincount((own - a) * PARTS // max(1, b - a), minlength=PARTS)]))
        if len(block) == _ROWS:
            yield np.stack(block).astype(np.float32)
            block = []
    if block:
        yield np.stack(block).astype(np.float32)


@dataclass
class VoteModel:
    """Labelled latent vectors, their votes, and the projection that makes such vectors."""
    project: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) @ self.project)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Chance of label 1: the share of the votes, where a labelled document weighs by its
        similarity to the eighth power.  Documents like no other get the prior."""
        cosines = np.maximum(self.latent(counts) @ self.vectors.T, 0)
        k = min(VOTERS, cosines.shape[1])
        top = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosines, top, 1).astype(np.float64) ** 8 + 1e-12
        score = (weight * self.votes[top]).sum(axis=1) / weight.sum(axis=1)
        return np.where(cosines.max(axis=1) > 0, np.clip(score, 0, 1), self.prior)


def fit_votes(documents: DataFrame, labels: DataFrame) -> VoteModel | None:
    """Fit on ``labels`` (doc_id, label 0 or 1): at most ``LABELLED`` documents of each class, picked
    by a hash of their doc_id.  Null without any labelled document."""
    named = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    picked = [named.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
              for c in (0, 1)]
    picked = cut_lineage(picked[0].union(picked[1]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = np.concatenate(list(text_counts(batch["text"])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"],
                 pa.array([np.minimum(r, 65_535).astype(np.uint16).tobytes() for r in rows])],
                ["doc_id", "label", "counts"])

    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = join_checked(text, picked, "doc_id", "inner").select("doc_id", "label", "text").mapInArrow(
        count, "doc_id long, label int, counts binary").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        return None
    # The counts stay as narrow as they came; only a block of them at a time becomes real numbers.
    blocks = [np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint16).reshape(batch.num_rows, -1)
              for batch in rows.to_batches(_ROWS)]
    votes = rows["label"].to_numpy().astype(float)
    del rows
    holders = sum((b > 0).sum(axis=0) for b in blocks)
    idf = np.log((1 + len(votes)) / (1 + holders)).astype(np.float32) + 0.1

    def times_gram(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float32)
        weighted = (unit(np.log1p(b.astype(np.float32)) * idf) for b in blocks)
        return sum((w.T @ (w @ x)).astype(np.float64) for w in weighted)

    basis = range_basis(times_gram, SEQUENCES + PARTS, RANK)
    model = VoteModel((idf[:, None] * basis).astype(np.float32), np.empty(0), votes, votes.mean())
    model.vectors = np.concatenate([model.latent(b.astype(np.float32)) for b in blocks]).astype(np.float32)
    return model


def score_texts(documents: DataFrame, model: VoteModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text); 1.0 without a model."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = ([model.score(c) for c in text_counts(batch["text"])] if model
                      else [np.ones(batch.num_rows)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(scores).astype(np.float64))],
                ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) as ``labels`` (doc_id, label) marks such texts.  Returns
    ``doc_id`` and ``score``, between 0 and 1, higher for label 1.

    Only the text is an input of the score.  Null and empty texts, and all texts when nothing is
    labelled, score the share of label 1 in the fitted sample (1.0 without labels).  Repeated rows
    are each scored.  Other columns are ignored."""
    return score_texts(documents, fit_votes(documents, labels))
