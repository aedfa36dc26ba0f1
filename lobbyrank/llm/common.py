"""Shared helpers: reading tables, size-checked joins, files in shared storage and fast word
hashing on Arrow columns."""

from __future__ import annotations

import re
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import lobbyrank
from lobbyrank.operators.numbering import dense_number

# A word is a run of anything but the ASCII space and control characters 9-13.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

BROADCAST_ROWS = 1_500_000
SLICE_BYTES = 1 << 19


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that it needn't be installed there."""
    name = "lobbyrank-package.zip"
    if any(name in f for f in spark.sparkContext.listFiles):
        return
    root = Path(lobbyrank.__file__).parent
    target = Path(tempfile.mkdtemp(prefix="lobbyrank-package-")) / name
    with zipfile.ZipFile(target, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(target))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose executors can run this package."""
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def join_checked(left: DataFrame, small: DataFrame, on: str | list[str], how: str,
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a side that is usually small.  It is broadcast only after its rows were counted
    and found to be at most ``max_rows``; beyond that the same join shuffles both sides.  ``small``
    should be materialised, because it is read twice, and hold a few numbers a row."""
    few = small.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(small) if few else small, on, how)


def with_row_keys(documents: DataFrame, name: str = "__row") -> DataFrame:
    """Add a column that tells the rows of ``documents`` (doc_id, text) apart.  It is the doc_id where each
    row has one of its own.  If any is null or repeats, all rows are numbered by doc_id (null last) and
    text instead, so that a smaller key still means a doc_id that is not larger."""
    doc_id = F.col("doc_id").cast("long")
    if documents.groupBy(doc_id.alias("doc_id")).count().where("count > 1 or doc_id is null").isEmpty():
        return documents.withColumn(name, doc_id)
    return dense_number(documents, [doc_id.asc_nulls_last(), F.xxhash64("text")], name)


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI and the path within it.  Folders written on a cluster must
    be in storage that all executors share."""
    if re.match(r"^(file:)?/", path):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, or one longer text, to
    bound the memory of vectorised work on them."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, ...]:
    """Powers of the base and of its inverse, and two buffers to work in."""
    inverse = pow(_BASE, -1, 1 << 64)
    return (*(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, inverse)),
            np.empty(size, np.uint64), np.empty(size, bool))


def word_hashes(texts: pa.Array, lower: bool = False,
                separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, and where each row's words start (one more
    entry than rows).  Null texts have no words.  ``lower`` treats A-Z as a-z.  The hash of a word
    is a polynomial in its bytes, read off one running sum over the whole column."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets, size = offsets - offsets[0], len(data)
    power, inverse, sums, inside = _powers(max(SLICE_BYTES, 1 << (size - 1).bit_length()))
    sums, inside = sums[:size], inside[:size]

    values, visible = _BYTE_VALUES.copy(), np.ones(256, bool)
    if lower:
        values[65:91] = values[97:123]
    visible[list(separators)] = False
    np.take(visible, data, out=inside, mode="clip")
    np.take(values, data, out=sums, mode="clip")
    np.multiply(sums, power[:size], out=sums)
    np.cumsum(sums, out=sums)

    # A word starts where its inside does, or where a row starts, and ends likewise.
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    start, end = inside & first[:-1], inside & first[1:]
    start[0], end[-1] = inside[0], inside[-1]
    start[1:] |= inside[1:] & ~inside[:-1]
    end[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * inverse[starts]), np.searchsorted(starts, offsets)


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit numbers as a column of Spark's signed longs."""
    return pa.array(np.ascontiguousarray(x, np.uint64).view(np.int64))
