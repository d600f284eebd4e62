"""The conversation tree against a plain walk over all prefixes, with small shards too.

All conversations are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

from claimpath.llm.prefix_tree import double_array, ordered_turns
from claimpath.llm.queries import conversation_tree

TALKS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_tree(talks):
    """Every node by its turns, from the definition."""
    members, ends = {}, {}
    for conv, turns in talks:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(o) > len(m) and o[:len(m)] == m for o in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_talks(seed):
    rng = random.Random(seed)
    says = [("user", ""), ("user", "hi"), ("assistant", "hi"), ("user", "é😀"), ("", "a" * 40)]
    talks = [(i, [rng.choice(says) for _ in range(rng.randrange(7))]) for i in range(-3, 60)]
    talks += [(100 + i, [says[1]] * 5) for i in range(30)] + [(200 + i, [says[1]] * i) for i in range(12)]
    return talks + [(300, [(f"r{i}", "x") for i in range(700)]), (301, [(f"r{i}", "x") for i in range(650)])]


@pytest.mark.parametrize("seed,shard", [(1, 1 << 18), (2, 40), (3, 1)])
def test_tree_matches_a_plain_walk(spark, seed, shard):
    talks = made_up_talks(seed)
    if shard == 1:
        talks = talks[:-2]
    rows = conversation_tree(spark.createDataFrame([(*t, "x") for t in talks], TALKS), shard).collect()
    assert sorted((tuple(r) for r in rows), key=str) == plain_tree(talks)


def test_small_tables(spark):
    for talks in ([], [(5, [])], [(5, []), (4, [("user", "a")])], [(7, [("user", "a")] * 3)]):
        rows = conversation_tree(spark.createDataFrame([(*t, "x") for t in talks], TALKS)).collect()
        assert sorted((tuple(r) for r in rows), key=str) == plain_tree(talks)


def test_turns_are_ordered_with_null_turns_first(spark):
    rows = [(1, 2, "user", "c", "x"), (1, None, None, None, "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "a", "x"),
            (1, 0, "user", "a", "x"), (2, 0, "assistant", None, None)]
    talks = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in talks.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "c")], 2: [("assistant", "")]}


@pytest.mark.parametrize("seed", range(6))
def test_double_array_holds_exactly_the_tree(seed):
    rng = np.random.default_rng(seed)
    count = 400
    pairs = {}
    while len(pairs) < count:
        above = int(rng.integers(0, len(pairs) // (1 + seed) + 1))
        pairs.setdefault((above, int(rng.integers(0, 60 * seed + 9))))
    parent, turn = np.array(list(pairs)).T
    turn = np.unique(turn, return_inverse=True)[1]
    base, check, number = double_array(parent, turn)
    cell = {0: 0}
    for node, (above, by) in enumerate(zip(parent, turn, strict=True), start=1):
        cell[node] = base[cell[above]] + number[by]
        assert check[cell[node]] == cell[above]
    assert len(set(cell.values())) == count + 1 == np.count_nonzero(check >= 0)
