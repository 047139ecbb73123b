"""The trie of conversation openings: every sequence of first turns that conversations share or end with.

Conversations are sorted by their turns, so those with a common opening lie
side by side, and the turns that two neighbours share (their longest common
prefix, LCP) are an edge between them.  Taking the edges from the deepest up,
union-find merges neighbours into components, and every merge is a branching
node of the trie.

Each task does this for blocks of neighbours.  Only openings of a block's
first or last conversation can go on in another block, so a block's forest is
contracted to those two paths.  Paths of neighbouring blocks are merged, 64
forests at a time, until one is left.  No task holds more than a block or 64
contracted forests, whatever share of the conversations begins alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.session import cut_lineage

# Turns of the conversations that are merged in memory at a time.
BLOCK_TURNS = 400_000
# Contracted forests merged by one task.
FAN_IN = 64
_WIDTH = 16
_ROW = ("part long, block long, is_open boolean, node binary, parent binary, on_left boolean, on_right boolean, "
        "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, last_bytes long, ends array<long>")
_ARROW = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("is_open", pa.bool_()), ("node", pa.binary()), ("parent", pa.binary()),
    ("on_left", pa.bool_()), ("on_right", pa.bool_()), *[(c, pa.int64()) for c in (
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "last_bytes")],
    ("ends", pa.list_(pa.int64()))])


def _turn_keys(conversations: DataFrame) -> DataFrame:
    """Per conversation a sort key of one 16-byte digest per turn, and the bytes of each text."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit("")), lambda t: F.coalesce(t["text"], F.lit("")))
    digest = F.transform("turns", lambda t: F.substring(
        F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * _WIDTH))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.unhex(F.array_join(digest, "")), F.lit(b"")).alias("key"),
        F.coalesce(F.transform("turns", lambda t: F.octet_length(text(t)).cast("long")), F.array().cast("array<long>"))
        .alias("sizes"))


def _path_ids(key: bytes) -> list[bytes]:
    """An id for every opening of a conversation, the empty one first."""
    state, ids = hashlib.sha256(), [b""]
    for at in range(0, len(key), _WIDTH):
        state.update(key[at:at + _WIDTH])
        ids.append(state.copy().digest()[:_WIDTH])
    return ids


def _shared_turns(a: bytes, b: bytes) -> int:
    most, at = min(len(a), len(b)), 0
    while at < most and a[at:at + _WIDTH] == b[at:at + _WIDTH]:
        at += _WIDTH
    return at // _WIDTH


class _Forest:
    """The trie of one block of sorted conversations; ``nodes`` are its ends and branchings.

    A node stands for the unbranched turns above it as well, up to its
    parent's depth.
    """

    def __init__(self, keys: list[bytes], ids: list[int], sizes: list[list[int]]):
        starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
        self.keys = [keys[i] for i in starts]
        self.ends = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
        # Bytes of the first d texts, for each distinct conversation.
        self.bytes = [np.concatenate([[0], np.cumsum(sizes[i], dtype=np.int64)]).astype(np.int64) for i in starts]
        n = len(starts)
        self.first, self.last = list(range(n)), list(range(n))
        self.depth = [len(k) // _WIDTH for k in self.keys]
        self.convs = [len(e) for e in self.ends]
        self.smallest = [min(e) for e in self.ends]
        self.children, self.leaves, self.saved, self.parent = [0] * n, [0] * n, [0] * n, [-1] * n
        self._merge_neighbours()

    def _is_open(self, v: int) -> bool:
        return self.first[v] == 0 or self.last[v] == len(self.keys) - 1

    def _new_node(self, depth: int, first: int) -> int:
        for column, value in ((self.first, first), (self.last, first), (self.depth, depth), (self.convs, 0),
                              (self.smallest, None), (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.parent, -1)):
            column.append(value)
        return len(self.depth) - 1

    def _adopt(self, parent: int, child: int) -> None:
        self.parent[child] = parent
        self.first[parent] = min(self.first[parent], self.first[child])
        self.last[parent] = max(self.last[parent], self.last[child])
        self.convs[parent] += self.convs[child]
        least = self.smallest[parent]
        self.smallest[parent] = self.smallest[child] if least is None else min(least, self.smallest[child])
        if not self._is_open(child):
            # Open nodes are counted once their parts of all blocks are known.
            self.children[parent] += 1
            self.leaves[parent] += self.leaves[child] or 1
            texts = self.bytes[self.first[child]]
            self.saved[parent] += self.saved[child] + (self.convs[child] - 1) * int(
                texts[self.depth[child]] - texts[self.depth[parent]])

    def _merge_neighbours(self) -> None:
        n = len(self.keys)
        shared = [_shared_turns(a, b) for a, b in zip(self.keys, self.keys[1:])]
        group, top = list(range(n)), list(range(n))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for i in sorted(range(n - 1), key=lambda i: -shared[i]):
            left, right = find(i), find(i + 1)
            node = top[left]
            if self.depth[node] != shared[i]:
                node = self._new_node(shared[i], self.first[node])
                self._adopt(node, top[left])
            self._adopt(node, top[right])
            group[right] = left
            top[left] = node
        root = top[find(0)]
        if self.depth[root]:
            self._adopt(self._new_node(0, 0), root)

    def rows(self, part: int, block: int) -> pa.RecordBatch:
        """Every turn of every node; those on the block's first and last path are open."""
        paths = _path_ids(self.keys[0]), _path_ids(self.keys[-1])
        shared = _shared_turns(self.keys[0], self.keys[-1])
        columns: list[list] = [[] for _ in _ARROW]
        runs = len(self.keys)
        for v, depth in enumerate(self.depth):
            above, up = (self.depth[self.parent[v]], self.parent[v]) if self.parent[v] >= 0 else (-1, -1)
            is_open, texts = self._is_open(v), self.bytes[self.first[v]]
            on_left = self.first[v] == 0
            path = paths[0] if on_left else paths[1]
            saved = self.saved[v]
            for d in range(depth, above, -1):
                size = int(texts[d] - texts[d - 1]) if d else 0
                lowest = d == depth
                if is_open:
                    counts = (self.children[v], self.leaves[v], self.saved[v]) if lowest else (0, 0, 0)
                else:
                    saved += (self.convs[v] - 1) * size
                    counts = (self.children[v] if lowest else 1, self.leaves[v] or 1, saved)
                ends_open = not is_open and d == above + 1 and self._is_open(up)
                if ends_open:
                    parent = paths[0][above] if self.first[up] == 0 else paths[1][above]
                else:
                    parent = path[d - 1] if is_open and d else None
                known = None if is_open or ends_open else self.smallest[v] if d > above + 1 else self.smallest[up]
                row = (part, block, is_open, path[d] if is_open else None, parent, is_open and on_left,
                       is_open and (not on_left or d <= shared), d, self.smallest[v], known, self.convs[v], *counts,
                       size, self.ends[v] if lowest and v < runs else [])
                for column, value in zip(columns, row):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _block_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, block, turns = TaskContext.get().partitionId(), 0, 0
    keys, ids, sizes = [], [], []
    for batch in batches:
        for conv, key, size in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "key", "sizes")]):
            ids.append(conv)
            keys.append(key)
            sizes.append(size)
            turns += len(size) + 1
            if turns >= BLOCK_TURNS:
                yield _Forest(keys, ids, sizes).rows(part, block)
                keys, ids, sizes, turns, block = [], [], [], 0, block + 1
    if keys:
        yield _Forest(keys, ids, sizes).rows(part, block)


def _merged(paths: pd.DataFrame, is_last: bool) -> pd.DataFrame:
    """One forest of several neighbouring ones; only its own first and last path stay open."""
    order = list(zip(paths["part"], paths["block"]))
    least, most = min(order), max(order)
    at_left = paths["on_left"] & np.array([o == least for o in order])
    at_right = paths["on_right"] & np.array([o == most for o in order])
    nodes = paths.assign(on_left=at_left, on_right=at_right).groupby("node", sort=False).agg({
        "parent": "first", "on_left": "max", "on_right": "max", "depth": "first", "conv_id": "min", "n_convs": "sum",
        "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum", "last_bytes": "first"})
    table = {node: row for node, row in zip(nodes.index, nodes.reset_index().to_dict("records"))}
    for row in sorted(table.values(), key=lambda r: -r["depth"]):
        row["is_open"] = not is_last and bool(row["on_left"] or row["on_right"])
        if not row["is_open"]:
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (row["n_convs"] - 1) * row["last_bytes"]
            if row["depth"]:
                above = table[row["parent"]]
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_tokens"] += row["saved_tokens"]
    return pd.DataFrame(table.values()).assign(part=paths["part"].min(), block=0, parent_conv_id=None, ends=None)[_ARROW.names]


def _merge_some(paths: pd.DataFrame) -> pd.DataFrame:
    return _merged(paths, False)


def _merge_all(paths: pd.DataFrame) -> pd.DataFrame:
    return _merged(paths, True)


def _merge_paths(paths: DataFrame) -> DataFrame:
    """The nodes that lie in several blocks, whole; ``parent`` still names the node above."""
    paths = paths.drop("ends").withColumn("ends", F.lit(None).cast("array<long>"))
    parts = (paths.agg(F.max("part")).first()[0] or 0) + 1
    span, done = 1, []
    while True:
        is_last = span >= parts
        merge = _merge_all if is_last else _merge_some
        merged = cut_lineage(paths.groupBy(F.floor(F.col("part") / span)).applyInPandas(merge, _ROW))
        done.append(merged.where("not is_open"))
        if is_last:
            return reduce(DataFrame.unionByName, done)
        paths, span = merged.where("is_open"), span * FAN_IN


def _digests_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and place."""
    node, state = None, None
    schema = pa.schema([("node", pa.binary()), ("digest", pa.string())])
    for batch in batches:
        found = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            text = ",".join(map(str, ids))
            if key != node or state is None:
                if state is not None:
                    found.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(text.encode())
            else:
                state.update(f",{text}".encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], schema=schema)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``; other columns are ignored.  A node is named by its
    smallest member ``conv_id`` and its ``depth`` in turns, so its turn is
    turn ``depth`` of that conversation (see ``with_turns``).  ``n_convs``
    counts the conversations that begin so, ``n_children`` the ways in which
    they go on, ``n_leaves`` the openings below (or here) that nothing
    follows.  ``saved_tokens`` are the bytes of text that storing each turn
    below and here only once would save.  ``ends_sha256`` is the digest of the
    ascending, comma-joined ids of the conversations that end here; equal
    digests in two versions of the data mean the same conversations.

    A null role or text counts as empty, null turns as no turns; rows without
    ``conv_id`` are left out.  Rows repeating a ``conv_id`` are conversations
    of their own.  No conversations give no nodes.
    """
    keys = cut_lineage(_turn_keys(conversations))
    pieces = cut_lineage(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                         .mapInArrow(_block_forests, _ROW))
    paths = pieces.where("is_open")
    shared = _merge_paths(paths)
    # A hot node's ids go through one task in order, as the digest demands, but never lie in memory together.
    lists = (paths.where("size(ends) > 0").select("node", "part", "block", "ends").repartition("node")
             .sortWithinPartitions("node", "part", "block").select("node", "ends"))
    digests = lists.mapInArrow(_digests_in_order, "node binary, digest string")
    smallest = shared.select(F.col("node").alias("_node"), F.col("conv_id").alias("_above"))
    shared = (shared.drop("parent_conv_id").join(digests, "node", "left")
              .join(smallest, F.col("parent") == F.col("_node"), "left")
              .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("_above")))
              .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))))
    # Each block looks its own paths up, so a parent of many nodes is spread over the blocks.
    above = (paths.select("part", "block", F.col("node").alias("parent")).join(smallest, F.col("parent") == F.col("_node"))
             .drop("_node"))
    inner = (pieces.where("not is_open").join(above, ["part", "block", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
             .withColumn("ends_sha256", F.sha2(F.array_join("ends", ","), 256)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(columns).unionByName(shared.select(columns))


def with_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """``nodes`` with the ``role`` and ``text`` of their last turn (null for the empty opening).

    ``conv_id`` must be unique in ``conversations``.
    """
    turn = F.try_element_at("turns", F.nullif(F.col("depth"), F.lit(0)).cast("int"))
    return (nodes.join(conversations.select("conv_id", "turns"), "conv_id", "left")
            .select(*nodes.columns, turn["role"].alias("role"), turn["text"].alias("text")))
