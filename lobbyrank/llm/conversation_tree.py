"""The prefix tree of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns, the root having none.  Conversations are written as paths
of turn ids, dealt to shards by range and sorted there, so that all members of a node stand together.
Each shard pads its turn ids to matrices, a few turns wide, sorts their rows and marks where columns
change: that gives the number of turns each conversation shares with the one before it.  All sums of a
node follow from these numbers by adding up its members' rows, also across shards, so only nodes on the
border between two shards need to be put together afterwards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked
from lobbyrank.session import cut_lineage

COLUMNS = 4  # turns that a matrix is wide
END = b"\xff" * 16  # greater than any turn id, so that longer conversations come first
NO_ENDS = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (its turns' 16-byte ids and an end mark) and
    ``sizes`` (the bytes of each turn's text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = turns.select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn").cast("long").alias("turn"), role.alias("role"),
            F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")).alias("id"),
            F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), True)
    return ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.concat(F.unhex(F.array_join("turns.id", "")), F.lit(END)).alias("path"),
        F.col("turns.size").alias("sizes"))


def sort_paths(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               conv_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by path, then conv_id, and how many turns each shares with the one
    before it (-1 for the first).  ``ids`` holds all turns' ids as two numbers each."""
    order = np.argsort(conv_ids, kind="stable")
    shared = np.full(len(order), -1)
    at, group, depth = np.arange(len(order)), np.zeros(len(order), np.int64), 0
    while len(at) > 1:  # conversations that still agree with a neighbour
        rows = order[at]
        columns = depth + np.arange(COLUMNS)
        inside = columns < lengths[rows][:, None]
        matrix = np.full((len(at), COLUMNS, 2), np.iinfo(np.uint64).max, np.uint64)
        matrix[inside] = ids[(starts[rows][:, None] + columns)[inside]]
        sort = np.lexsort([*matrix.reshape(len(at), -1).T[::-1], group])
        order[at], matrix = rows[sort], matrix[sort]

        same_group = group[1:] == group[:-1]
        changed = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        equal = COLUMNS - changed.sum(axis=1)
        shared[at[1:][same_group]] = depth + equal[same_group]
        tied = same_group & (equal == COLUMNS)
        group = np.concatenate([[0], np.cumsum(~tied)])
        depth += COLUMNS
        more = (np.append(tied, False) | np.append(False, tied)) & (lengths[order[at]] >= depth)
        at, group = at[more], group[more]
    if len(order) > 1:
        shared[1:] = np.minimum(shared[1:], np.minimum(lengths[order[1:]], lengths[order[:-1]]))
    return order, shared


def _common_turns(a: bytes, b: bytes) -> int:
    x, y = (np.frombuffer(p[:-16], "V16") for p in (a, b))
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each shard's first conversation shares with the shard before it, and its last with
    the next (-1 at both ends).  Two paths a shard go through one task, two numbers to the driver."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for row in (r for b in batches for r in b.to_pylist()):
            shared = -1 if last is None else _common_turns(last, row["first"])
            last = row["last"]
            yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "shared": shared}])

    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    found = cut_lineage(ends).coalesce(1).sortWithinPartitions("shard").mapInArrow(
        compare, "shard long, shared long").collect()
    before = [r["shared"] for r in found]
    return {r["shard"]: b for r, b in zip(found, zip(before, [*before[1:], -1]))}


def _ends_hash(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _nodes(shard: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, depth by depth.  Nodes that other shards hold too have a ``key``, and
    nodes below such a one have its key as ``parent_key``."""
    conv_ids = shard["conv_id"].to_numpy()
    paths, sizes = (shard[c].combine_chunks() for c in ("path", "sizes"))
    ids = np.frombuffer(b"".join(paths.to_pylist()), ">u8").reshape(-1, 2).astype(np.uint64)
    lengths = pc.binary_length(paths).to_numpy().astype(np.int64) // 16 - 1  # without the end mark
    starts = np.cumsum(lengths + 1) - lengths - 1
    order, shared = sort_paths(ids, starts, lengths, conv_ids)
    shared[0] = before

    first_path, last_path = ids[starts[order[0]]:], ids[starts[order[-1]]:]
    # Bytes of all texts up to each turn, and where each conversation's turns start there.
    offsets = (np.cumsum(lengths) - lengths)[order]
    total = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())]).astype(np.int64)
    conv_ids, lengths = conv_ids[order], lengths[order]
    new_leaf = (lengths > shared).astype(np.int64)

    parents = None
    first_key, last_key = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16)
    key_above = {}
    rows = np.arange(len(order))
    depth = 0
    while len(rows):
        own = shared[rows]
        begin = np.flatnonzero(np.concatenate([[True], own[1:] < depth]))
        stop = np.append(begin[1:], len(rows))
        saved = total[offsets[rows] + np.maximum(own, 0)] - total[offsets[rows] + max(depth - 1, 0)]
        columns = {
            "conv_id": np.minimum.reduceat(conv_ids[rows], begin),
            "n_convs": stop - begin,
            "n_children": np.add.reduceat(((own <= depth) & (lengths[rows] > depth)).astype(np.int64), begin),
            "n_leaves": np.add.reduceat(new_leaf[rows], begin),
            "saved_tokens": np.add.reduceat(np.where(own >= depth, saved, 0), begin),
        }
        # Nodes that the neighbouring shards hold too: the first up to a depth, and the last.
        keys = {}
        if depth <= before and rows[0] == 0:
            keys[0] = first_key.digest()
        if depth <= after and rows[-1] == len(order) - 1:
            keys[len(begin) - 1] = last_key.digest()
        over = np.searchsorted(parents[0], rows[begin], side="right") - 1 if depth else None
        exact = lengths[rows] == depth
        closed = stop - np.add.reduceat(exact.astype(np.int64), begin)
        members = conv_ids[rows]
        hashes, parts = [], []
        for i, (x, y) in enumerate(zip(closed.tolist(), stop.tolist())):
            part = i in keys
            hashes.append(None if part else _ends_hash(members[x:y]) if x < y else NO_ENDS)
            parts.append(",".join(map(str, members[x:y].tolist())) if part else None)
        yield pa.RecordBatch.from_pydict({
            "depth": np.full(len(begin), depth),
            "key": pa.array([keys.get(i) for i in range(len(begin))], pa.binary()),
            "parent_key": pa.array([key_above.get(i) for i in over.tolist()] if depth else [None], pa.binary()),
            "parent_conv_id": parents[1][over] if depth else pa.nulls(1, pa.int64()),
            **columns, "ends_sha256": pa.array(hashes, pa.string()), "ends": pa.array(parts, pa.string())})
        parents, key_above = (rows[begin], columns["conv_id"]), keys
        for key, path in ((first_key, first_path), (last_key, last_path)):
            key.update(path[depth:depth + 1].tobytes())
        depth += 1
        rows = rows[lengths[rows] >= depth]


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put nodes of several shards together, from rows sorted by node and shard.  Ids of conversations
    that end at a node are hashed as they come."""
    node, digest, any_ends = None, None, False
    schema = pa.schema([("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
                        *((c, pa.int64()) for c in ("conv_id", *SUMS)), ("ends_sha256", pa.string())])

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], schema)

    for row in (r for b in batches for r in b.to_pylist()):
        ends = row.pop("ends")
        row.pop("shard")
        if node is None or (row["key"], row["depth"]) != (node["key"], node["depth"]):
            if node:
                yield done()
            node, digest, any_ends = row, hashlib.sha256(), False
        else:
            for c in SUMS:
                node[c] += row[c]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
        if ends:
            digest.update((("," if any_ends else "") + ends).encode())
            any_ends = True
    if node:
        yield done()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, from their turns (conv_id, turn, role, text).  Conversations
    without turns can be listed by conv_id in ``conversations``.  Returns one row per node:

    * ``conv_id``, the smallest of its members (the conversations that start with it), ``depth`` (its
      number of turns) and ``parent_conv_id``, its parent's ``conv_id`` (null for the root);
    * ``n_convs`` (members), ``n_children`` and ``n_leaves`` (nodes without children at or below it);
    * ``saved_tokens``: bytes of text that needn't be read again if each node at or below it is read once;
    * ``ends_sha256``: SHA-256 of the ids of members that end there, ascending, joined by commas.

    Turns are ordered by ``turn``, nulls first, then by role and a hash of their text.  Null roles and
    texts are empty; repeated rows are turns of their own.  Rows with a null conv_id form no conversation
    and are left out; without conversations there are no nodes.  Other columns are ignored.  A
    conversation's turn ids (24 bytes each) must fit in a task; members of a node needn't."""
    paths = conversation_paths(turns, conversations).where("conv_id is not null")
    shards = cut_lineage(paths.repartitionByRange("path", "conv_id").withColumn(
        "shard", F.spark_partition_id().cast("long")))
    borders = _borders(shards)
    sums = ", ".join(f"{c} long" for c in ("conv_id", *SUMS))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            shard = table["shard"][0].as_py()
            for nodes in _nodes(table, *borders[shard]):
                yield nodes.append_column("shard", pa.array([shard] * nodes.num_rows))

    found = cut_lineage(shards.mapInArrow(
        grow, f"depth long, key binary, parent_key binary, parent_conv_id long, {sums}, "
              "ends_sha256 string, ends string, shard long"))
    parts = found.where("key is not null").select(
        "depth", "key", "parent_key", "conv_id", *SUMS, "ends", "shard")
    border = cut_lineage(parts.repartition("key").sortWithinPartitions("key", "depth", "shard").mapInArrow(
        _joined, f"depth long, key binary, parent_key binary, {sums}, ends_sha256 string"))
    whole = found.where("key is null").drop("key", "ends", "shard").unionByName(
        border.drop("key"), allowMissingColumns=True)
    above = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("__above"))
    return join_checked(whole, above, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("__above", "parent_conv_id")).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")
