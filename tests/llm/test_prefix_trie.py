"""The trie of conversation prefixes against plain Python.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tiffin.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth string, node string"


def test_subtree_totals(spark):
    r = random.Random(3)
    # A random tree, a long chain below one of its nodes, a broad node, and a lone root.
    parent = {0: None, **{i: r.randrange(max(0, i - 6), i) for i in range(1, 80)}}
    parent |= {80: 40, **{i: i - 1 for i in range(81, 180)}} | {i: 120 for i in range(180, 240)} | {500: None}
    value = {i: r.randint(0, 9) for i in parent}
    total = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, value[i], 1) for i, p in parent.items()], "node long, parent long, v long, one long")
    got = trie.subtree_totals(tree, ["v", "one"]).collect()
    assert {r["node"]: r["v"] for r in got} == total and len(got) == len(parent)
    assert {r["node"]: r["one"] for r in got}[80] == 160
    assert trie.subtree_totals(tree.limit(0), ["v"]).count() == 0


def brute_force(rows):
    own = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()
        own[c].append((turn is not None, turn or 0, digest, role, text))
    members = defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        turns = [x[3:] for x in sorted(own.get(c - c % 5, []))[:h] + sorted(own[c])[h:]]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            up = node[:-1]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return {(
        min(members[n])[0], len(n), min(members[n[:-1]])[0] if n else None, len(members[n]), children[n], leaves[n], saved[n],
        hashlib.sha256(",".join(str(c) for c in sorted(c for c, ends in members[n] if ends)).encode()).hexdigest(),
    ) for n in members}


@pytest.mark.parametrize("stretch", [64, 3])
def test_trie_against_plain_python(spark, monkeypatch, stretch):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "IDS_IN_PIECE", 4)
    r = random.Random(7)
    rows = [(c, t, r.choice(["user", "user", None]), r.choice(["yes", "nö", ""]) if t < 3 else "go on") for c in range(1, 60) for t in range(r.randint(1, 12))]
    # A long conversation and its copy, many equal short ones, repeated and null turns.
    rows += [(c, t, "user", f"{t % 7}") for c in (100, 101) for t in range(70)] + [(c, 0, "user", "hello") for c in range(200, 240)]
    rows += [(300, None, "user", "first"), (300, 0, None, None), (300, 0, None, None), (300, 0, "user", "x" * 50_000), (-4, 1, "user", "yes")]
    r.shuffle(rows)
    got = trie.prefix_trie(trie.rebuilt_conversations(spark.createDataFrame([(*row, "q", "q") for row in rows], TURNS).repartition(5))).collect()
    wanted = brute_force(rows)
    assert set(map(tuple, got)) == wanted and len(got) == len(wanted)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([(None, 1, "user", "x", "q", "q")], TURNS)
    assert trie.prefix_trie(trie.rebuilt_conversations(nothing)).count() == 0
