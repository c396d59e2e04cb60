"""The prefix trie of conversations against a plain walk of all prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quarry.llm import prefixes


def trie_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(c) for c in children[node]]
        words = len(node[-1][1].split()) if node else 0
        return max(sum(b[0] for b in below), 1), (len(members[node]) - 1) * words + sum(b[1] for b in below)

    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), *subtree(node),
             sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


def found(df):
    rows = [tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cells", [1 << 25, 1 << 14])
def test_trie_equals_a_plain_walk(spark, monkeypatch, cells):
    monkeypatch.setattr(prefixes, "MAX_CELLS", cells)
    monkeypatch.setattr(prefixes, "_IDS", 3)
    rng = random.Random(cells)
    conversations = {c: [(rng.choice("ab"), rng.choice(["", "two words", "z"])) for _ in range(rng.randint(0, 5))] for c in rng.sample(range(10**6), 80)}
    turns = [(c, i, role, text) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefixes.prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ids)
    assert found(trie) == trie_by_hand(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, node string, owner int"
    rows = [(5, None, None, None, "x", 1), (5, 1, "user", "hi you", "x", 1), (3, None, "", "", None, 2), (None, 1, "user", "lost", "y", 3),
            (9, 1, "user", "hi", "y", 3), (9, 1, "user", "hi", "y", 3)]
    expected = trie_by_hand({5: [("", ""), ("user", "hi you")], 3: [("", "")], 9: [("user", "hi"), ("user", "hi")]})
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, schema))) == expected
    assert prefixes.prefix_trie(spark.createDataFrame([], schema)).count() == 0
