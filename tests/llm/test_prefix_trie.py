"""The chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from hazardlens.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """All beginnings of all conversations, each kept with its members."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def check(spark, conversations, more=None, size=4096):
    rows = [(c, None if t == 0 else t, role, text or None, "other") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = conversation_trie(table, more, size)
    assert found.columns == COLUMNS
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_trie(conversations)


def some_conversations(rng, n):
    lines = [("user", "hi"), ("user", "hello there"), ("assistant", "a b c"), ("assistant", ""), ("", "hi"), ("u", "serhi")]
    ids = rng.sample(range(-50, 10 * n), n)
    return {c: [rng.choice(lines[:rng.randint(1, 6)]) for _ in range(rng.randint(1, 6))] for c in ids}


@pytest.mark.parametrize("size", [1, 7, 4096])
def test_matches_listing_all_beginnings(spark, rng, size):
    """Shards of one conversation, of a few, and one for all."""
    conversations = some_conversations(rng, 120)
    conversations |= {5000 + i: [("user", "hello there"), ("assistant", "same answer")] for i in range(60)}
    conversations[9000] = [("user", "again and again")] * 200
    conversations |= {c: [] for c in (-99, 9001)}
    ids = spark.createDataFrame([(c,) for c in [*conversations, -99]], "conv_id long")
    check(spark, conversations, ids, size)


def test_missing_and_repeated_values(spark):
    turns = spark.createDataFrame([(None, 0, "user", "lost"), (1, 0, "user", "b"), (1, 0, "user", "b"), (1, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    rows = {r["depth"]: r for r in conversation_trie(turns).collect()}
    assert sorted(rows) == [0, 1, 2, 3] and {r["n_convs"] for r in rows.values()} == {1}
    assert conversation_trie(turns.limit(0)).count() == 0
