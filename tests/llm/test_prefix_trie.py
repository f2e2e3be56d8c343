"""The trie of conversations against a trie of dictionaries. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from postpulse.llm.prefix_trie import NodeTable, conversation_trie

TURNS = "conv_id long, turn int, role string, text string, n_convs string, size int"


def _conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    own = random.Random(4)
    texts = ["hi", "hello", "", None, "straße", "x" * 5000, "hi "]
    out = {k: [(own.choice(["user", "assistant", None]), own.choice(texts)) for _ in range(own.randint(1, 6))] for k in range(0, 60)}
    out |= {k: [("user", "same"), ("assistant", "answer"), ("user", "bye")] for k in range(100, 140)}
    return out | {-5: [("user", "same")], 900: [("user", None)] * 40}


def _brute_force(conversations: dict[int, list]) -> dict[tuple[int, int], tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for k, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(k)
        ends[path].append(k)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = {path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest() for path in members}
    return {
        (own[0], len(path)): (members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path], digest[path])
        for path, own in members.items()
    }


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(k, None if n == 0 else n, *turn, "own column", 3) for k, own in _conversations().items() for n, turn in enumerate(own)]
    return spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None, None)], TURNS).repartition(4)


@pytest.mark.parametrize("bounds", [(100_000, 100_000), (20, 1000), (5, 12)])
def test_matches_brute_force(turns, bounds):
    rows = conversation_trie(turns, subtree_turns=bounds[0], table_nodes=bounds[1]).collect()
    want = _brute_force(_conversations())
    assert len(rows) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in rows} == want


def test_conversations_without_turns_end_at_the_root(turns, spark):
    named = spark.createDataFrame([(7000,), (-9,), (3,)], "conv_id long")
    rows = conversation_trie(turns, named).collect()
    want = _brute_force(_conversations() | {7000: [], -9: []})
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want


def test_empty_table(turns):
    assert conversation_trie(turns.limit(0)).count() == 0


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 5000))
    digests[:, 10] = digests[:, 11]
    table = NodeTable(*digests)
    slots = table.slots(*digests)
    assert slots[10] == slots[11] and sorted(set(slots.tolist())) == list(range(4999))
    assert (table.slots(digests[0], digests[1] + 1) == -1).all() and not len(NodeTable(*digests[:, :0]).high)
