"""The tree of shared beginnings against one that is built in memory. All chat turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyhawk.llm import conversation_trie
from tallyhawk.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def expected(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        own = tuple(conversations[conv_id])
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
    below, rows = defaultdict(list), set()
    for node in sorted(members, key=len, reverse=True):
        children = below[node]
        leaves = sum(x[0] for x in children) or 1
        spared = sum(x[1] for x in children) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(x) for x in members[node] if len(conversations[x]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children), leaves, spared, sha256(ends.encode()).hexdigest()))
        if node:
            below[node[:-1]].append((leaves, spared))
    return rows


@pytest.mark.parametrize("most_loose", [1_000, 40])
def test_tree_matches_one_built_in_memory(spark, monkeypatch, most_loose):
    monkeypatch.setattr(conversation_trie, "MOST_LOOSE", most_loose)
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "", "tool"]), rng.choice(["yes", "nö", "", "a long answer"]))
    told = {i: [turn() for _ in range(rng.choice([0, 1, 2, 5]))] for i in range(-3, 200)}
    told |= {i: told[9] for i in range(300, 360)} | {400 + i: [("user", "go on")] * 70 + [turn()] * (i % 3) for i in range(9)}
    rows = [(i, None if k == 0 else 2 * k, role or None, text or None, "x", k) for i, own in told.items() for k, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", None, None)], TURNS)
    ids = spark.createDataFrame([(i, 0) for i in told], "conv_id long, turn int")
    found = prefix_trie(frame, ids).collect()
    assert {tuple(x) for x in found} == expected(told)
    assert len(found) == len(expected(told))


def test_role_and_text_are_kept_apart(spark):
    frame = spark.createDataFrame([(1, 0, "ab", "c", "", 0), (2, 0, "a", "bc", "", 0), (3, 0, "ab", "c", "", 0)], TURNS)
    assert prefix_trie(frame, frame).filter("depth = 1").select("conv_id", "n_convs").orderBy("conv_id").collect() == [(1, 2), (2, 1)]


def test_equal_turns_and_no_conversations(spark):
    frame = spark.createDataFrame([(1, 0, "user", x, "", 0) for x in "baab"] + [(2, 0, "user", x, "", 0) for x in "abab"], TURNS)
    assert [x.n_convs for x in prefix_trie(frame, frame).collect()] == [2] * 5
    assert prefix_trie(frame.limit(0), frame.limit(0)).count() == 0
