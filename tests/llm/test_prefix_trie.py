"""The trie of conversations against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cashlake.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, node string, path int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    members[()] = []
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(str(conv))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return {(own[0] if own else None, len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, own in members.items()}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_match_a_plain_trie(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 3)
    pick = random.Random(block_turns)
    # Made-up turns, few enough for many shared beginnings.
    said = [("user", "a"), ("user", "é" * 9), ("assistant", "a"), ("", ""), ("user", "x" * 100_000)]
    conversations = {k: [pick.choice(said[:3]) for _ in range(pick.randrange(1, 9))] for k in range(60)}
    conversations |= {k: [said[0]] * 5 for k in range(100, 120)} | {200: [said[0]] * 40, 201: [said[4]], 202: [said[3]] * 2, 300: []}
    rows = [(c, k, r or None, t or None, "clash", 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "left out", "clash", 1)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids, block_turns).collect()} == brute_force(conversations)


def test_repeated_turns_and_an_empty_table(spark):
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (1, None, "system", "b", "", 0)]
    got = {tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == brute_force({1: [("system", "b"), ("user", "a"), ("user", "a")]})
    assert {tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame([], COLUMNS)).collect()} == brute_force({})
