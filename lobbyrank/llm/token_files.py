"""Token ids in packed binary files.

A file holds the ids of consecutive documents, each id in the fewest bits that hold the vocabulary,
most significant bit first.  Ids are packed in blocks of ``BLOCK_IDS``; a block starts on a byte,
and all but the last are equally long, so a block's place follows from its number.

    bytes 0-7     magic "PACKIDS1"
    then          the blocks
    then          the index: doc_id (int64) of every document, then documents + 1 positions (int64)
                  at which each document's ids start
    last 24 bytes bits per id, number of documents, number of ids (int64 each, little-endian)
"""

from __future__ import annotations

import json
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lobbyrank.llm.common import open_store, text_slices
from lobbyrank.session import cut_lineage

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 18
NO_ID = -(1 << 63)
CACHED_WORDS = 450_000
# The published split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN_ENDS = {".", ",", ";", ":", "!", "?"}  # a piece of their own after letters
_SPACE = re.compile(r" (?=\S)")
_WIDE = re.compile(r" (?:\s|$)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids in ``bits`` bits each."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1)[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    octets = np.zeros((count, 4), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        octets[:, 4 - bits // 8:] = raw.reshape(count, bits // 8)
    else:
        spread = np.zeros((count, 32), np.uint8)
        spread[:, 32 - bits:] = np.unpackbits(raw, count=count * bits).reshape(count, bits)
        octets = np.packbits(spread, axis=1)
    return octets.view(">u4").ravel().astype(np.uint32)


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1 characters stand for
    themselves, the others for the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes whole texts.  For byte-level vocabularies, whose merges never cross the pieces of the
    split pattern, the ids of words are remembered (key: the word, value: its ids with the space
    before it), so a repeated word is encoded once.  Everything else goes through the tokenizer as
    it is."""

    LETTERS = _byte_letters()

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        own = json.loads(self.whole.to_str())
        split = own["pre_tokenizer"] or {}
        self.special = [t["content"] for t in own["added_tokens"]]
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split["add_prefix_space"] and not own["normalizer"])
        self.model = self.whole.model
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", chr(self.LETTERS[32]))
        else:
            letters = piece.encode().decode("latin-1").translate(self.LETTERS)
        ids = [t.id for t in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> bytes:
        if max(text) >= "\u0250":  # scripts on which versions of Unicode may differ
            return self._whole(text)
        found = []
        for p in SPLIT.findall(text):
            if p not in self.pieces:
                self.pieces[p] = self._piece(p)
            found.append(self.pieces[p])
        return b"".join(found)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) < "\u0250"):
            ids = self._piece(" " + word)
        elif word[-1:] in PLAIN_ENDS and word[:-1].isalpha():
            ids = self[word[:-1]] + self._pieces(word[-1])
        else:
            ids = self._pieces(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_piece or any(s in text for s in self.special):
            return self._whole(text)
        if len(self) + len(self.pieces) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        # A space before a visible character always starts a piece.
        first, *words = _SPACE.split(text) if _WIDE.search(text) else text.split(" ")
        return (self._pieces(first) if first else b"") + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class PackedFile:
    """Random access to one file of packed ids."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        self.bits, docs, self.count = np.frombuffer(self.file.read_at(24, size - 24), "<i8").tolist()
        index = np.frombuffer(self.file.read_at(16 * docs + 8, size - 32 - 16 * docs), "<i8")
        self.doc_ids, self.starts = index[:docs], index[docs:]

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to before ``end``."""
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        block = BLOCK_IDS * self.bits // 8
        count = min(last * BLOCK_IDS, self.count) - first * BLOCK_IDS
        data = self.file.read_at(-(-count * self.bits // 8), len(MAGIC) + first * block)
        return unpack(data, self.bits, count)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]

    def document(self, i: int) -> np.ndarray:
        return self.read(int(self.starts[i]), int(self.starts[i + 1]))


def write_token_files(documents: DataFrame, tokenizer: str, folder: str,
                      end_id: int = 0) -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them to packed files under ``folder``
    in ascending order of doc_id.  Returns the list of files: ``part`` (their order), ``path``,
    ``n_docs`` and ``n_tokens``.

    ``tokenizer`` is a path that executors can open.  Null and empty texts hold the end id alone; a
    null doc_id comes first.  Rows that repeat a doc_id are all written.  Each task writes a file of
    its own name, and only files of tasks that ended well are in the list, so lost executors do no
    harm.  An empty table gives an empty list."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        bits = max(end_id, encoder.whole.get_vocab_size() - 1).bit_length()
        stop = np.array([end_id], "<u4").tobytes()
        store, base = open_store(folder)
        name = f"ids-{uuid.uuid4().hex}.bin"
        docs, sizes, left, out = [], [], [], None
        for batch in text_slices(batches):
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(posixpath.join(base, name))
                out.write(MAGIC)
            ids = [encoder.encode(t or "") + stop for t in batch["text"].to_pylist()]
            docs.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
            sizes += [len(x) // 4 for x in ids]
            waiting = np.frombuffer(b"".join(left + ids), "<u4")
            full = len(waiting) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, full, BLOCK_IDS):
                out.write(pack(waiting[at:at + BLOCK_IDS], bits))
            left = [waiting[full:].tobytes()]
        if out is None:
            return
        out.write(pack(np.frombuffer(b"".join(left), "<u4"), bits))
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
        out.write(np.concatenate(docs).astype("<i8").tobytes() + starts.tobytes())
        out.write(np.array([bits, len(sizes), starts[-1]], "<i8").tobytes())
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "path": posixpath.join(folder, name),
            "n_docs": len(sizes), "n_tokens": int(starts[-1])}])

    return cut_lineage(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read packed files back: one row per document with ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers)."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = PackedFile(row["path"])
            for a in range(0, len(file.doc_ids), 1000):
                b = min(a + 1000, len(file.doc_ids))
                starts = file.starts[a:b + 1]
                data = file.read(int(starts[0]), int(starts[-1])).astype("<u4").tobytes()
                at = (4 * (starts - starts[0])).tolist()
                doc_ids = file.doc_ids[a:b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID),
                     pa.array(starts[:-1] + row["before"]), pa.array(np.diff(starts)),
                     pa.array([zlib.crc32(data[x:y]) for x, y in zip(at, at[1:])], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row a file: a running sum over them is small.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.repartition(files.count() or 1, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
