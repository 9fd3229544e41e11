"""The prefix trie against plain loops over all conversations, which are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from haulcast.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, a string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(chats):
    members = defaultdict(list)
    for conv_id, said in sorted(chats.items()):
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    children = defaultdict(list)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        leaves[start] = sum(leaves[x] for x in children[start]) or 1
        saved[start] = (len(members[start]) - 1) * words + sum(saved[x] for x in children[start])
    rows = set()
    for start, ids in members.items():
        ends = ",".join(str(i) for i in ids if chats[i] == start)
        parent = members[start[:-1]][0] if start else None
        rows.add((ids[0], len(start), parent, len(ids), len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_of(spark, chats, more=()):
    turns = [(i, None if k == 0 else k, role or None, text or None, 0, "x") for i, said in chats.items() for k, (role, text) in enumerate(said)]
    turns = random.Random(0).sample(turns, len(turns)) + list(more)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    return {tuple(r[c] for c in COLUMNS) for r in prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), ids).collect()}


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_equals_loops(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    chance = random.Random(6)
    turns = [("user", "a b"), ("user", ""), ("", "a b"), ("assistant", "é\x1cf g"), ("assistant", "w " * 50)]
    chats = {i: tuple(chance.choices(turns[: 1 + i % 5], k=chance.randrange(7))) for i in range(150)}
    chats[500] = tuple(chance.choices(turns, k=40))
    chats[501] = chats[500][:33]
    chats |= {i: chats[500][:5] for i in range(600, 650)}
    assert trie_of(spark, chats, [(None, 0, "user", "no id", 0, "x")]) == expected(chats)


def test_only_conversations_without_turns_and_none(spark):
    assert trie_of(spark, {3: (), 12: ()}) == expected({3: (), 12: ()})
    assert trie_of(spark, {}) == set()
