"""The tree of conversation beginnings against sets of tuples, and the radix tree against a dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from ccikit.llm import conversations
from ccikit.llm.conversations import prefix_tree
from ccikit.llm.radix import Node, insert


def plain_tree(rows, members):
    talks = {c: [] for c in members}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(conv)
    out = set()
    for path, convs in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = sum(all(len(q) <= len(p) or q[:len(p)] != p for q in below) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(path))))
        out.add((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_talks(count, longest):
    # Made-up turns: few texts, so that many conversations begin alike; some are equal, some have none.
    rows = []
    for conv in range(count):
        turns = [(conv, t, random.choice(["user", None]), random.choice(["hi", "é", None, "tell me more"])) for t in range(random.randint(0, longest))]
        rows += turns
    return rows + [(count, None, "system", "first"), (count, 0, "user", "hi"), (count, 0, "user", "hi"), (None, 0, "user", "nobody's")]


@pytest.mark.parametrize("piece, task_turns", [(4096, 200_000), (3, 40), (1, 7)])
def test_tree_equals_plain_prefixes(spark, monkeypatch, piece, task_turns):
    random.seed(piece)
    for name, value in {"PIECE": piece, "TASK_TURNS": task_turns, "LIST_IDS": 2}.items():
        monkeypatch.setattr(conversations, name, value)
    rows, members = made_up_talks(70, 7), [*range(70), 500, 501, -4]
    random.shuffle(rows)
    turns = spark.createDataFrame([(*r, b"extra") for r in rows], "conv_id long, turn long, role string, text string, node binary").repartition(5)
    found = prefix_tree(turns, spark.createDataFrame([(m,) for m in members], "conv_id long")).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == plain_tree(rows, members)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_radix_tree_equals_a_dictionary():
    random.seed(4)
    root, expected = Node(b""), {}
    for k in range(5000):
        key = bytes(random.choices(range(random.choice([2, 30, 256])), k=random.choice([1, 3, 3, 8])))
        insert(root, key, k)
        expected.setdefault(key, []).append(k)
    found, todo = {}, [(root, b"")]
    while todo:
        node, path = todo.pop()
        path += node.prefix
        if node.values:
            found[path] = node.values
        todo += [(child, path + bytes([byte])) for byte, child in node.items()]
    assert found == expected
