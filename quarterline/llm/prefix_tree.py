"""The prefix tree of conversations: which turns many of them start with, and what sharing saves.

A turn becomes a 16-byte id, so a conversation is a byte string. Sorted by it, conversations with a
common beginning are neighbours, and Spark splits them into ranges of equal size however many start
alike. Each task grows adaptive radix trees over bounded runs of neighbours: inner nodes have a
layout that fits their number of children, and bytes without a branch are one path. Only places
where whole turns end become nodes of the result.

A node whose conversations lie in several trees comes in parts. Each tree knows the conversation
before and after its own, hence which nodes it shares and which of them began earlier. It counts
only what began with it, so the parts add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.storage import stored

ID_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
PART = (
    "node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends string"
)
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _turn_id(turn: Column) -> Column:
    """Big-endian size of the text in bytes and 96 bits of a digest of role and text, as hex digits."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(F.md5(named), 1, 24))


class Node:
    """A branch of an adaptive radix tree.

    ``path`` holds the bytes that all keys below share after the branching one. Up to 16 children
    lie beside their sorted bytes, up to 48 behind an index of 256 places, more in 256 places.
    """

    __slots__ = ("children", "entry", "index", "path")

    def __init__(self, path: bytes, entry: int | None = None) -> None:
        self.path, self.entry = path, entry
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        place = self.index.find(byte)
        return self.children[place] if place >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if self.index is not None and len(self.children) in (16, 48):
            self._widen()
        if self.index is None:
            self.children[byte] = node
        elif len(self.index) == 256:
            self.children.append(node)
            self.index[byte] = len(self.children)
        else:
            place = bisect_left(self.index, byte)
            self.index.insert(place, byte)
            self.children.insert(place, node)

    def _widen(self) -> None:
        branches = list(self.branches())
        if len(branches) == 16:
            self.index = bytearray(256)
            for place, (byte, _) in enumerate(branches, 1):
                self.index[byte] = place
            self.children = [node for _, node in branches]
        else:
            self.index, self.children = None, [None] * 256
            for byte, node in branches:
                self.children[byte] = node

    def branches(self) -> Iterator[tuple[int, Node]]:
        """Children with their bytes, in order."""
        if self.index is None:
            return ((byte, node) for byte, node in enumerate(self.children) if node)
        if len(self.index) == 256:
            return ((byte, self.children[place - 1]) for byte, place in enumerate(self.index) if place)
        return zip(self.index, self.children, strict=True)


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def insert(node: Node, key: bytes, entry: int) -> None:
    """Add a key that the tree does not hold yet."""
    at = 0
    while True:
        path = node.path
        if not key.startswith(path, at):
            shared = common(path, key[at : at + len(path)])
            lower = Node(path[shared + 1 :], node.entry)
            lower.index, lower.children = node.index, node.children
            node.path, node.entry, node.index, node.children = path[:shared], None, bytearray(), []
            node.add(path[shared], lower)
        at += len(node.path)
        if at == len(key):
            node.entry = entry
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1 :], entry))
            return
        node, at = below, at + 1


class TurnNodes:
    """The places of a radix tree where whole turns end, each after the one that it continues."""

    def __init__(self, tree: Node) -> None:
        self.parent, self.depth, self.size, self.entry = [-1], [0], [0], [None]
        waiting = [(tree, b"", 0)]
        while waiting:
            node, begun, above = waiting.pop()
            begun += node.path
            whole = len(begun) - len(begun) % ID_BYTES
            for at in range(0, whole, ID_BYTES):
                self.parent.append(above)
                self.depth.append(self.depth[above] + 1)
                self.size.append(int.from_bytes(begun[at : at + 4], "big"))
                self.entry.append(None)
                above = len(self.parent) - 1
            if node.entry is not None:
                self.entry[above] = node.entry
            rest = begun[whole:]
            waiting.extend((below, rest + bytes([byte]), above) for byte, below in reversed(list(node.branches())))


def _prefix_digests(key: bytes, turns: int) -> list[bytes]:
    """A digest of each beginning of 0 to ``turns`` turns."""
    running = hashlib.blake2b(digest_size=ID_BYTES)
    digests = [running.digest()]
    for turn in range(turns):
        running.update(key[turn * ID_BYTES : (turn + 1) * ID_BYTES])
        digests.append(running.digest())
    return digests


def _grow(keys: list[bytes], ids: list[int], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Nodes of the tree over sorted keys, given the keys that stand before and after them."""
    starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
    tree = Node(b"")
    for entry, start in enumerate(starts):
        insert(tree, keys[start], entry)
    starts.append(len(keys))
    nodes = TurnNodes(tree)
    size = len(nodes.parent)

    # The first key's beginnings are the first nodes; the last key's are found upwards from the last.
    names: dict[int, bytes] = {}
    begun_before = -1 if before is None else common(before, keys[0]) // ID_BYTES
    names.update(enumerate(_prefix_digests(keys[0], begun_before) if before is not None else []))
    going_on = set()
    if after is not None:
        digests = _prefix_digests(keys[-1], common(keys[-1], after) // ID_BYTES)
        at = size - 1
        while at >= 0:
            if nodes.depth[at] < len(digests):
                names[at] = digests[nodes.depth[at]]
                going_on.add(at)
            at = nodes.parent[at]

    convs, first, children, leaves, saved = [0] * size, [2**63 - 1] * size, [0] * size, [0] * size, [0] * size
    has_child = [False] * size
    digest, first_end, ends = [NO_ENDS] * size, [None] * size, [None] * size
    for i in range(size - 1, -1, -1):
        entry = nodes.entry[i]
        if entry is not None:
            own = ids[starts[entry] : starts[entry + 1]]
            convs[i] += len(own)
            first[i] = min(first[i], own[0])
            text = ",".join(map(str, own))
            if i in names:
                first_end[i], ends[i] = own[0], text
            else:
                digest[i] = hashlib.sha256(text.encode()).hexdigest()
        begins = i > begun_before
        saved[i] += nodes.size[i] * (convs[i] - begins)
        leaves[i] += not has_child[i] and i not in going_on
        above = nodes.parent[i]
        if above >= 0:
            has_child[above] = True
            convs[above] += convs[i]
            first[above] = min(first[above], first[i])
            children[above] += begins
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    parents = [names.get(above) for above in nodes.parent]
    parent_ids = [None if above < 0 or above in names else first[above] for above in nodes.parent]
    columns = [[names.get(i) for i in range(size)], parents, parent_ids, first, nodes.depth, convs, children, leaves, saved, digest, first_end, ends]
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=[x.split()[0] for x in PART.split(", ")]
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined parts, which come in order."""
    node, running = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if own == node:
                running.update(b",")
            else:
                if running:
                    yield result()
                node, running = own, hashlib.sha256()
            running.update(ends.encode())
    if running:
        yield result()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (depth 0) included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role`` and ``text`` in order. A
    null role or text counts as empty, a null array as a conversation without turns; rows that
    share an id count one by one, and other columns are ignored. Without conversations there are
    no nodes. Returned per node:

    - ``conv_id``: the smallest id of the conversations that start so; ``parent_conv_id``: the same
      of the beginning that is one turn shorter (null at the root);
    - ``depth``: turns; ``n_convs``: conversations; ``n_children``: beginnings that are one turn longer;
    - ``n_leaves``: beginnings at or below this one that nothing continues;
    - ``saved_tokens``: text bytes that need not be processed again when conversations share the
      turns at and below this node;
    - ``ends_sha256``: digest of the ids of the conversations that end here, ascending, by commas.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    key = F.unhex(F.array_join(F.transform(turns, _turn_id), ""))
    keys = conversations.select(F.col("conv_id").cast("long"), key.alias("key")).repartitionByRange("key", "conv_id")
    keys = stored(keys.withColumn("shard", F.spark_partition_id()), "conversation-keys")
    # Two keys per range, whatever the number of conversations.
    ranges = keys.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("shard").collect()
    before = {b.shard: bytes(a.high) for a, b in zip(ranges, ranges[1:], strict=False)}
    after = {a.shard: bytes(b.low) for a, b in zip(ranges, ranges[1:], strict=False)}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, list[bytes], list[int], bytes | None] | None = None
        for batch in batches:
            shards = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                shard, own = int(shards[start]), batch.slice(start, end - start)
                own_keys = own.column(1).to_pylist()
                follows = held is not None and held[0] == shard
                if held:
                    yield _grow(*held[1:], own_keys[0] if follows else after.get(held[0]))
                held = (shard, own_keys, own.column(2).to_pylist(), held[1][-1] if follows else before.get(shard))
        if held:
            yield _grow(*held[1:], after.get(held[0]))

    ordered = keys.select("shard", "key", "conv_id").repartition("shard").sortWithinPartitions("shard", "key", "conv_id")
    parts = stored(ordered.mapInArrow(grow, PART), "tree-parts")

    pieces = parts.where("ends is not null").select("node", "first_end", "ends")
    ends = pieces.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = parts.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums
    )
    shared = shared.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    # Two paths per tree at most: few rows beside the whole.
    shared = stored(shared, "shared-nodes")

    below = parts.where("node is null and parent is not null").unionByName(shared, allowMissingColumns=True)
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = below.drop("parent_conv_id").join(names, "parent", "left")
    return parts.where("node is null and parent is null").select(*RESULT).unionByName(linked.select(*RESULT))
