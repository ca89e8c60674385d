"""Trie totals against a plain dictionary of beginnings; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from linetally.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """(smallest member, depth) -> all other columns."""
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for node in filter(None, members):
        children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    out = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out[own[0], len(node)] = (parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


@pytest.mark.parametrize("band", [2, 16])
def test_totals_equal_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "MEMBERS", 3)
    rnd = random.Random(band)
    conversations = {7: [("user", "one two")] * (9 * band)}  # one far longer than the others
    for c in range(10, 60):
        start = conversations[rnd.choice(list(conversations))]
        more = [(rnd.choice(["user", ""]), " ".join(rnd.choices("abc", k=rnd.randrange(4)))) for _ in range(rnd.randrange(4))]
        conversations[c] = start[: rnd.choice([1, 2, band, band + 1, 5 * band])] + more
    conversations |= {c: conversations[10] for c in range(100, 140)} | {3: [], -12: []}
    rows = [(c, k, role or None, text or None, "clash", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(3,), (None,)], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert found(got) == brute_force(conversations)


def test_odd_turns(spark):
    # a null turn comes first, equal turns are all kept, and rows without conv_id are left out
    rows = [(1, 5, "user", "b", "", 0), (1, None, "user", "a", "", 0), (2, 1, "user", "a", "", 0), (2, 1, "user", "a", "", 0), (None, 1, "user", "a", "", 0)]
    expected = brute_force({1: [("user", "a"), ("user", "b")], 2: [("user", "a")] * 2})
    assert found(trie.conversation_trie(spark.createDataFrame(rows, TURNS))) == expected
    # role and text are told apart
    rows = [(1, 1, "ab", "c", "", 0), (2, 1, "a", "bc", "", 0)]
    assert trie.conversation_trie(spark.createDataFrame(rows, TURNS)).count() == 3


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(none).count() == 0
    only = found(trie.conversation_trie(none, spark.createDataFrame([(4,)], "conv_id long")))
    assert only == brute_force({4: []})
