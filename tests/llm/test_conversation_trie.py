from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ringside.llm.conversation_trie import NODES, prefix_tree

SCHEMA = "conv_id long, position int, role string, text string, path string, depth int"


def nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The tree's rows, from all beginnings of all conversations."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        spared = (len(own) - 1) * len(node[-1][1]) if node else 0
        below[node] = sum(below[x][0] for x in children[node]) or 1, spared + sum(below[x][1] for x in children[node])
        ends = ",".join(map(str, sorted(i for i in own if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def invented(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chat turns: many copies, common beginnings, beginnings of others, and one long conversation."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "Hi", "é🙂", "hi", "more words"]))
    first = [turn() for _ in range(6)]
    made = {i: first[: rng.randrange(7)] + [turn() for _ in range(rng.choice([0, 0, 1, 4]))] for i in rng.sample(range(-50, 1000), 200)}
    return made | {i: first for i in range(2000, 2150)} | {3000: first * 40, 3001: first * 40 + [turn()], 3002: []}


@pytest.mark.parametrize("partitions", [1, 9, 40])
def test_every_beginning_is_a_node(spark, partitions):
    conversations = invented(partitions)
    rows = [(i, place, role or None, text or None, "clash", 1) for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None, "clash", 1) for i in conversations] + [(None, 1, "user", "of no conversation", "clash", 1)]
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = prefix_tree(spark.createDataFrame(rows, SCHEMA)).select(*NODES).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found), key=repr) == nodes(conversations)


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
