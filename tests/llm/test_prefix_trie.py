"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from basketry.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conversation)
        ends[tuple(turns)].append(conversation)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), sum(not children[n] for n in below), saved, digest))
    return sorted(rows, key=lambda r: r[:2])


# Conversations made up for the test.
def made_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["", "a", "a b", "Ab c d\ne", " ", "é " * 5]
    made = {}
    for i in rng.sample(range(10**6), 60):
        start = rng.choice(list(made.values())) if made and rng.random() < 0.7 else []
        made[i] = start[: rng.randint(0, 9)] + [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 3, 12]))]
    return made


@pytest.mark.parametrize("block,chunk", [(4, 1 << 16), (1, 3), (3, 2)])
def test_trie_equals_the_plain_one(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    made = made_conversations(block)
    rows = [(c, 10 * t, role or None, text or None, "x", 0) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, block int").repartition(5)
    found = prefix_trie.describe_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=lambda r: r[:2]) == plain_trie(made)


def test_turns_without_number_repeated_turns_and_missing_ids(spark):
    rows = [(7, 1, "user", "b"), (7, None, None, "a"), (7, 1, "user", "b"), (None, 0, "user", "lost"), (3, 5, None, "a"), (3, 6, "assistant", "z"), (3, 6, "assistant", "c")]
    found = prefix_trie.describe_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = plain_trie({7: [("", "a"), ("user", "b"), ("user", "b")], 3: [("", "a"), ("assistant", "c"), ("assistant", "z")]})
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=lambda r: r[:2]) == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.describe_trie(none).count() == 0
    alone = prefix_trie.describe_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert list(map(tuple, alone.select(COLUMNS).collect())) == plain_trie({4: [], 2: []})
