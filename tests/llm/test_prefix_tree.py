"""The tree of conversations against one built turn by turn; all conversations are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shirase.llm.prefix_tree import BlockMinima, conversation_tree

TURNS = "conv_id long, turn int, role string, text string, node string, parent string, depth string, part string"


def by_dictionary(rows, ids=()):
    """Every distinct beginning with its members, and sums over all beginnings that extend it."""
    said = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(int)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {n: ",".join(str(c) for c in sorted(m) if paths[c] == n) for n, m in members.items()}
    return {
        (min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    }


def check(spark, rows, ids=(), **more):
    turns = spark.createDataFrame([(*x, "n", "p", "d", "0") for x in rows], TURNS)
    others = spark.createDataFrame([(x,) for x in ids], "conv_id long")
    found = conversation_tree(turns, others, **more).collect()
    assert {(x.conv_id, x.depth): tuple(x[2:]) for x in found} == by_dictionary(rows, ids)
    assert len(found) == len({(x.conv_id, x.depth) for x in found})


@pytest.mark.parametrize("block_turns", [1_000_000, 12, 1])
def test_tree_of_odd_conversations(spark, block_turns):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(("user", "assistant")), rng.choice(("a", "b é"))) for c in range(60) for t in range(rng.randrange(6))]
    rows += [(c, t, "user", "the same " * t) for c in range(100, 140) for t in range(4)]  # many copies
    rows += [(200, t, "user", "a") for t in range(300)] + [(201, t, "user", "a") for t in range(299)]  # very long ones
    rows += [(300, None, None, None), (300, 1, "user", "a"), (301, 0, "", ""), (None, 0, "user", "a"), (302, 0, "user", "x" * 500_000)]
    check(spark, rows, [1, 400, 401], block_turns=block_turns)


def test_repeated_rows_stay(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "a")]
    check(spark, rows)


def test_few_conversations(spark):
    check(spark, [])
    check(spark, [], [5])
    check(spark, [(7, 0, "user", "a")])


def test_ranges_of_minima():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 100):
        values = rng.integers(0, 50, size)
        first, end = np.array([(a, b) for a in range(size) for b in range(a + 1, size + 1)]).T
        minima = BlockMinima(values.copy())
        assert minima.least(first, end).tolist() == [values[a:b].min() for a, b in zip(first, end, strict=True)]
        most = np.array([values[a:].min() for a in range(size)])
        expected = [a + int(np.argmax(values[a:] <= m)) for a, m in enumerate(most)]
        assert minima.next_at_most(np.arange(size), most).tolist() == expected
