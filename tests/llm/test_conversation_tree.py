"""The tree of turns equals one built from every conversation's beginnings, however many shards there are."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from panelspark.llm.conversation_tree import conversations_of, turn_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_turns() -> list[tuple]:
    """Short conversations from few texts, a third of them alike, with repeated turn numbers and nulls."""
    draw = random.Random(4)
    rows = []
    for conv_id in range(120):
        texts = ["hi there", "good  day"] if conv_id % 3 == 0 else draw.choices(["hi there", "yes", "", None, "no\tno no"], k=draw.randint(1, 5))
        rows += [(conv_id, i, draw.choice(["user", None]) if conv_id % 3 else "user", text, "x") for i, text in enumerate(texts)]
    return [*rows, (7, None, "system", "first", "x"), (7, 0, "user", "tie", "x"), (7, 0, "user", "tie", "x"), (None, 0, "user", "lost", "x")]


def expected(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    members = defaultdict(list)
    for conv_id, own in turns.items():
        path = tuple((t[3], t[5]) for t in sorted(own))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path)))
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = sum(all(q[:-1] != p or not q for q in members) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c, size in sorted(own) if size == len(path))
        children = sum(1 for p in below if len(p) == len(path) + 1)
        parent = min(members[path[:-1]])[0] if path else None
        out.add((min(own)[0], len(path), parent, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_chats", [1000, 40, 7])
def test_tree_equals_brute_force(spark, shard_chats):
    rows = made_up_turns()
    got = turn_tree(conversations_of(spark.createDataFrame(rows, SCHEMA).repartition(4)), shard_chats).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    chats = spark.createDataFrame([(3, []), (2, []), (None, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    digest = hashlib.sha256(b"2,3").hexdigest()
    assert [tuple(r) for r in turn_tree(chats).collect()] == [(2, 0, None, 2, 0, 1, 0, digest)]


def test_no_conversations(spark):
    assert turn_tree(conversations_of(spark.createDataFrame([], SCHEMA))).count() == 0
