"""The prefix tree of conversations against brute force, over invented turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarterline.llm import prefix_tree as tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def brute_force(conversations):
    chats = [(i, tuple((role or "", text or "") for role, text in turns or [])) for i, turns, _ in conversations]
    nodes = {turns[:d] for _, turns in chats for d in range(len(turns) + 1)}
    members = {node: sorted(i for i, turns in chats if turns[: len(node)] == node) for node in nodes}
    children = {node: [x for x in nodes if len(x) == len(node) + 1 and x[:-1] == node] for node in nodes}
    rows = []
    for node in nodes:
        below = [x for x in nodes if x[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(i for i, turns in chats if turns == node))
        rows.append((
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
            sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("seed", "batch"), [(1, 10_000), (2, 7), (3, 1)])
def test_nodes_match_brute_force_at_every_batch_size(spark, seed, batch):
    rng = random.Random(seed)
    turns = [("user", "hé"), ("user", "hi"), ("bot", "hi"), (None, None), ("", ""), ("user", "x" * 300), ("use", "rhi")]
    rows = [(i, [rng.choice(turns[: 2 + i % 6]) for _ in range(rng.randint(0, 6))], "kept?") for i in range(150)]
    # Copies, a long conversation and its beginnings, and one without turns.
    rows += [(200 + i, [turns[0], turns[2]], None) for i in range(40)]
    rows += [(300 + i, [turns[1]] * (40 - 10 * i), None) for i in range(3)] + [(400, None, None), (7, [turns[0]], None)]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = [tuple(r) for r in tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(got, key=str) == brute_force(rows)


def test_no_conversations_give_no_nodes(spark):
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_tree_keeps_order_in_every_layout():
    for size in (3, 16, 17, 48, 49, 256):
        keys = random.Random(size).sample([bytes([i, j]) for i in range(256) for j in (0, 9)], size) + [bytes([i]) for i in range(size)]
        root = tree.Node(b"")
        for key in keys:
            tree.insert(root, key, len(key))
        found, waiting = [], [(root, b"")]
        while waiting:
            node, key = waiting.pop()
            key += node.path
            found += [key] if node.entry is not None else []
            waiting.extend((below, key + bytes([byte])) for byte, below in reversed(list(node.branches())))
        assert found == sorted(keys)
