"""The prefix trie of a set of conversations: which openings they share, and what a prompt cache would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.storage import stored
from tickline.llm.text import map_texts
from tickline.session import materialize

#: Bytes of one message's digest within a conversation's path.
DIGEST = 16
NODE = "node binary, parent binary, place long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def messages(turns: DataFrame) -> DataFrame:
    """Gather rows (conv_id, turn, role, text) into one row per conversation: conv_id, messages.

    Messages are in order of turn, null first; equal turns in order of role
    and text.  Null roles and texts become empty; repeated rows stay.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(message))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))).alias("messages"))


class Minima:
    """Minima of any ranges of an array in constant time, by a table of those of 1, 2, 4, 8... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (step := 1 << (len(self.levels) - 1)) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, upwards (``step`` 1) or downwards (-1), are all ``floor`` or more: a binary search."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, width = self.levels[k], 1 << k
            low = start + count if step > 0 else start - count - width + 1
            fits = (low >= 0) & (low < len(level))
            fits[fits] = level[low[fits]] >= floor[fits]
            count[fits] += width
        return count


def _digests(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All message digests, as pairs of numbers, and where each conversation's begin (one more than conversations)."""
    ends = np.frombuffer(paths.buffers()[1], np.int32)[paths.offset : paths.offset + len(paths) + 1].astype(np.int64)
    data = paths.buffers()[2]
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].copy() if data is not None else np.zeros(0, np.uint8)
    return values.view(np.uint64).reshape(-1, 2), (ends - ends[0]) // DIGEST


def shared_depths(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of leading messages that each conversation has in common with the next one."""
    length = np.diff(first)
    common = np.minimum(length[:-1], length[1:])
    pair = np.repeat(np.arange(len(common)), common)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differs = (digests[first[pair] + at] != digests[first[pair + 1] + at]).any(1)
    np.minimum.at(common, pair[differs], at[differs])
    return common


def _common(a: bytes, b: bytes) -> int:
    """The number of leading messages that two paths have in common."""
    return int(shared_depths(*_digests(pa.array([a, b])))[0])


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """A digest of each of the path's prefixes of 0 to ``depth`` messages."""
    state = hashlib.md5(usedforsecurity=False)
    names = [state.digest()]
    for at in range(0, depth * DIGEST, DIGEST):
        state.update(path[at : at + DIGEST])
        names.append(state.digest())
    return names


def _nodes(rows: pa.RecordBatch, before: int, after: int, place: int) -> pa.RecordBatch:
    """The trie nodes of some consecutive conversations in order of path.

    ``before`` and ``after`` tell how many messages the first one shares
    with its predecessor and the last one with its successor (-1: there is
    none).  Nodes that reach beyond these rows get a name, and their counts
    cover these rows alone.
    """
    ids, paths, sizes = (rows.column(rows.schema.get_field_index(c)) for c in ("conv_id", "path", "sizes"))
    ids, n = ids.to_numpy(), rows.num_rows
    digests, first = _digests(paths)
    length = np.diff(first)
    shared = np.concatenate([[before], shared_depths(digests, first), [after]])

    # Every prefix of every conversation, the empty one included, and the bytes of text in it.
    begin = first[:-1] + np.arange(n)
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - begin[row]
    text = np.zeros(len(row), np.int64)
    text[depth > 0] = sizes.flatten().to_numpy()
    text = np.cumsum(text)
    text -= text[begin[row]]

    inner = Minima(shared[1:-1])
    left = row - inner.reach(row - 1, depth, -1)
    right = row + inner.reach(row, depth, 1)
    above = np.where(depth > 0, begin[left[np.arange(len(row)) - (depth > 0)]] + depth - 1, -1)

    node = np.flatnonzero(left == row)  # the first conversation speaks for all that share the prefix
    a, b, d = row[node], right[node], depth[node]
    onward = shared[b + 1] >= d
    open_ = onward | ((a == 0) & (before >= d))
    lowest = np.zeros(len(row), np.int64)
    lowest[node] = Minima(ids).between(a, b)
    children = np.bincount(above[node][(d > 0) & ~onward], minlength=len(row))
    leaves = np.concatenate([[0], np.cumsum(shared[1:] < length)])
    reused = text[begin + np.maximum(shared[1:], 0)]
    total = np.concatenate([[0], np.cumsum(reused)])
    saved = total[b] - total[a] + onward * reused[b] - (b - a + onward) * text[node - (d > 0)]

    last = n - 1
    heads = _prefix_names(paths[0].as_py(), max(before, 0)), _prefix_names(paths[last].as_py(), max(after, 0))
    names = np.full(len(row), None, object)
    for k, i, depth_, goes_on in zip(node[open_], a[open_], d[open_], onward[open_], strict=True):
        names[k] = heads[1 if goes_on else 0][depth_]
    parent = above[node]
    known = (d > 0) & np.equal(names[parent], None)

    same = (shared[1:-1] == length[1:]) & (length[1:] == length[:-1])
    runs = np.append(np.flatnonzero(np.append(True, ~same)), n)
    ends = np.full(len(row), None, object)
    for start, stop in zip(runs[:-1], runs[1:], strict=True):
        ends[begin[start] + length[start]] = ",".join(map(str, ids[start:stop].tolist()))
    hashed = [x if is_open else hashlib.sha256((x or "").encode()).hexdigest() for x, is_open in zip(ends[node], open_, strict=True)]

    columns = [
        pa.array(names[node], pa.binary()),
        pa.array(np.where((d > 0) & ~known, names[parent], None), pa.binary()),
        pa.array(np.full(len(node), place)),
        pa.array(lowest[node]),
        pa.array(d),
        pa.array(lowest[parent], mask=~known),
        pa.array(b - a + 1),
        pa.array(children[node]),
        pa.array(leaves[b + 1] - leaves[a]),
        pa.array(saved),
        pa.array(hashed, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODE.split(", ")])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a partition."""
    head = tail = block = None
    for batch in batches:
        if batch.num_rows:
            block = batch.column(0)[0].as_py() if head is None else block
            head = batch.column(1)[0].as_py() if head is None else head
            tail = batch.column(1)[batch.num_rows - 1].as_py()
    if head is not None:
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([head]), pa.array([tail])], ["block", "head", "tail"])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many messages each partition's first conversation shares with the one before it."""
    tail = None
    for batch in batches:
        for block, head, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([-1 if tail is None else _common(tail, head)])], ["block", "shared"])
            tail = following


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow each other in order of place; their ids go through the hash one part at a time."""
    names = [c.split()[0] for c in NODE.split(", ")]
    now, state, empty = None, hashlib.sha256(), True

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now | {"ends": state.hexdigest()}], schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if now is None or part["node"] != now["node"]:
                if now is not None:
                    yield done()
                now, state, empty = part, hashlib.sha256(), True
            else:
                now["conv_id"] = min(now["conv_id"], part["conv_id"])
                for name in names[6:10]:
                    now[name] += part[name]
            if part["ends"] is not None:
                state.update((part["ends"] if empty else "," + part["ends"]).encode())
                empty = False
    if now is not None:
        yield done()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of leading messages of any conversation, the empty one included.

    ``conversations`` has conv_id and messages, an array of (role, text) (see
    ``messages``).  Returns for each node: conv_id, the smallest among the
    conversations that begin so; depth, its number of messages;
    parent_conv_id, that of the node one message shorter (null at the
    root); n_convs; n_children; n_leaves, the childless nodes below it or
    itself; saved_tokens, the bytes of text that a cache of prefixes spares
    below it: each node's last text for all but one of its conversations;
    ends_sha256, a hash of the ids of conversations that end here, ascending
    and joined by commas.

    Conversations are sorted by the digests of their messages, so those that
    share a prefix are neighbours.  Each prefix searches a table of range
    minima over the shared depths for the first and the last of them.  Tasks
    handle a bounded number of neighbours at a time; the few nodes that
    reach further are merged afterwards, so no prefix, however common, has
    its conversations in one task.

    An empty table has no nodes.  Rows without conv_id are left out; rows
    that repeat one count as conversations of their own.  Null messages,
    roles and texts count as empty.  Further columns are ignored.
    """
    part = lambda m, name: F.coalesce(m[name], F.lit(""))
    digest = lambda m: F.md5(F.concat(F.octet_length(part(m, "role")).cast("string"), F.lit(":"), part(m, "role"), part(m, "text")).cast("binary"))
    said = F.coalesce("messages", F.array().cast(conversations.schema["messages"].dataType))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(said, digest), "")).alias("path"),
        F.transform(said, lambda m: F.octet_length(part(m, "text")).cast("long")).alias("sizes"),
    )
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    paths = materialize(paths.select(F.spark_partition_id().alias("block"), "path", "conv_id", "sizes"))

    edges = map_texts(paths.select("block", "path"), _edges, "block int, head binary, tail binary")
    seams = map_texts(edges.coalesce(1).sortWithinPartitions("block"), _seams, "block int, shared long").collect()
    before = {r.block: r.shared for r in seams}
    order = sorted(before)
    after = {a: before[b] for a, b in zip(order, order[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                block = batch.column(0)[0].as_py()
                seam = before[block]
            else:
                following = _common(held.column(1)[held.num_rows - 1].as_py(), batch.column(1)[0].as_py())
                yield _nodes(held, seam, following, (block << 32) + count)
                seam, count = following, count + 1
            held = batch
        if held is not None:
            yield _nodes(held, seam, after.get(block, -1), (block << 32) + count)

    nodes = stored(map_texts(paths, run, NODE))
    parts = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "place")
    merged = stored(map_texts(parts, _merge, NODE))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    every = nodes.where("node is null").unionByName(merged)
    open_ = every.where("parent is not null").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id")
    return every.where("parent is null").unionByName(open_).withColumnRenamed("ends", "ends_sha256").select(COLUMNS)
