"""The tree of shared beginnings against one built from whole sequences.

All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shoplake.llm.prefix_tree import gather_turns, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def expected(rows, turnless=()):
    turns = defaultdict(list)
    for i, turn, role, text, *_ in rows:
        if i is not None:
            turns[i].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {i: tuple(t[2:] for t in sorted(v)) for i, v in turns.items()} | {i: () for i in turnless}
    members, ends = defaultdict(list), defaultdict(list)
    for i, s in sequences.items():
        ends[s].append(i)
        for d in range(len(s) + 1):
            members[s[:d]].append(i)
    children = Counter(s[:-1] for s in members if s)
    leaves, saved = Counter(), Counter()
    for s, of in members.items():
        for d in range(len(s) + 1):
            leaves[s[:d]] += s not in children
            saved[s[:d]] += (len(of) - 1) * len(s[-1][1]) if s else 0
    return Counter(
        (min(of), len(s), min(members[s[:-1]]) if s else None, len(of), children[s], leaves[s], saved[s],
         hashlib.sha256(",".join(map(str, sorted(ends[s]))).encode()).hexdigest())
        for s, of in members.items()
    )


def made_up_turns():
    rng = random.Random(5)
    rows = []
    for i in range(120):
        depth = 60 if i == 17 else rng.randint(1, 6)
        rows += [(i, d, ["user", "assistant"][d % 2], rng.choice(["hi", "hi", "yes, é", "no"]), 9, "n") for d in range(depth)]
    rows += [(200 + i, 0, "user", "the same", 9, "n") for i in range(300)]  # one common conversation
    rows += [(600, None, None, None, 9, "n"), (601, None, "", "", 9, "n"), (602, 3, "a", "b:c", 9, "n"), (603, 3, "ab", ":c", 9, "n")]
    rows += [(604, 0, "user", "twice", 9, "n")] * 2 + [(None, 0, "user", "nobody's", 9, "n")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("task_turns", [0, 100, 20_000])
def test_tree_equals_one_of_whole_sequences(spark, task_turns):
    rows = made_up_turns()
    turns = gather_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    empty = spark.createDataFrame([(700,), (-5,)], "conv_id long").selectExpr("conv_id", "NULL AS turns")
    tree = prefix_tree(turns.unionByName(empty), task_turns)
    assert Counter(map(tuple, tree.collect())) == expected(rows, turnless=(700, -5))


def test_no_conversations(spark):
    assert prefix_tree(gather_turns(spark.createDataFrame([], TURNS))).isEmpty()
