"""The trie of shared beginnings against a dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from orderlens.llm.conversation_trie import FIELDS, DoubleArray, dense_ids, pack, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def nodes_directly(paths):
    """All nodes of {conversation: turns}, as the trie returns them."""
    members, children = defaultdict(list), defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, found in members.items():
        bytes_saved = (len(found) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += bytes_saved
            leaves[node[:d]] += not children[node]
    out = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(paths[c]) == len(node))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).digest() if ends else None))
    return sorted(out, key=str)


def trie_of(spark, paths, parts=3):
    """The trie's rows for {conversation: turns}; turns are dealt in any sequence, beside columns with clashing names."""
    rows = [(c, i, r, t, "x", 1) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(parts), ids).collect()
    return sorted([(*r[:7], None if r.ends is None else bytes(r.ends)) for r in found], key=str)


def test_branching_conversations(spark):
    rng = random.Random(7)
    # Made-up turns: few different ones, so that they recur at all depths and below different parents.
    turns = [("user", "hi"), ("user", "é" * 9), ("assistant", "hi"), ("", ""), ("assistant", "yes"), ("user", "no" * 40)]
    paths = {i * 7 - 90: tuple(rng.choice(turns[:2 + i % 5]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))) for i in range(300)}
    paths |= {10_000 + i: (turns[0], turns[2], turns[4]) for i in range(400)}  # one very frequent conversation
    paths |= {5: (turns[0],) * 120, 6: (turns[0],) * 119, 8: (*(turns[0],) * 80, turns[1])}  # long ones
    assert trie_of(spark, paths) == nodes_directly(paths)


@pytest.mark.parametrize("paths", [{1: ()}, {4: (("user", "a"),)}, {4: (("user", "a"),), 3: (("user", "a"),), 9: ()}])
def test_few_conversations(spark, paths):
    assert trie_of(spark, paths, 1) == nodes_directly(paths)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "b", "", 0), (1, 1, "user", None, "", 0), (1, 1, "user", None, "", 0), (None, 1, "user", "lost", "", 0),
            (2, 7, "", "b", "", 0), (2, 8, "user", "", "", 0), (2, 9, "user", "", "", 0)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in sorted(got, key=lambda r: r.depth)] == [(1, d, 2) for d in range(4)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_path_leads_through_its_own_slots():
    rng = np.random.default_rng(4)
    # Numbered turns drawn with skew: many nodes have a few children whose numbers lie far apart.
    paths = sorted({tuple((rng.pareto(0.4, rng.integers(0, 6)) * 3).astype(int) % 5000) for _ in range(5000)})
    lengths = np.array([len(p) for p in paths])
    starts = np.cumsum(lengths) - lengths
    turns = np.array([(t, -t, 1) for p in paths for t in p]).reshape(-1, FIELDS)
    codes = dense_ids(turns, np.arange(len(turns)) - np.repeat(starts, lengths))
    trie, seen = pack(codes, starts, lengths), {0: ()}
    assert isinstance(trie, DoubleArray)
    for i, path in enumerate(paths):
        slot = 0
        for d in range(len(path)):
            child = trie.base[slot] + codes[starts[i] + d]
            assert trie.check[child] == slot and seen.setdefault(int(child), path[:d + 1]) == path[:d + 1]
            slot = child
    n_nodes = len({p[:d] for p in paths for d in range(len(p) + 1)})
    assert len(seen) == n_nodes and trie.top < 2 * n_nodes + 5000
