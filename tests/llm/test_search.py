"""Ranked search against scores computed for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplake.llm import search
from shoplake.llm.search import search as best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, k):
    counted = [(i, c, sum(c.values())) for i, t in docs if (c := Counter(terms(t)))]
    n, length = len(counted), sum(size for *_, size in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for q, wanted in asked.items():
        scored = []
        for i, c, size in counted:
            short = 10 + 90 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * short))
                for t in wanted if t in c
            )
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(q, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scored)[:k])]
    return Counter(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "É", "1", "漢"])
    rows = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows += ["AA, bb! cc?"] * 40 + [None, "", " .,", "É" * 5, "aa " * 30_000 + "zz", "x\x7fy z"]
    return [(None if i % 50 == 7 else i // 2 if i % 20 == 3 else i, t) for i, t in enumerate(rows)]


QUERIES = [(1, "aa bb CC aa"), (2, "zz"), (3, None), (4, "absent"), (5, "É漢 a1 b c d e f g h hh"), (None, "x"), (None, "y"), (2, "c1")]


@pytest.mark.parametrize(("cells", "round_terms"), [(16_000_000, 20_000), (200, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, docs, cells, round_terms):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    # Columns named like the operator's own must not disturb it.
    table = spark.createDataFrame([(i, t, i, 1) for i, t in docs], "doc_id long, text string, query long, score int")
    asked = spark.createDataFrame([(i, t, 0) for i, t in QUERIES], "item_id long, text string, n int")
    for k in (1, 10):
        found = best_documents(table.repartition(3), asked, k=k, round_terms=round_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == expected(docs, QUERIES, k)


def test_search_of_and_with_nothing(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert best_documents(table.limit(0), asked).isEmpty()
    assert best_documents(table, asked.limit(0)).isEmpty()


def test_a_query_stops_before_the_end_of_its_lists():
    """One document far ahead of all others ends the reading early, and the
    positions that direct access reveals count as seen."""
    import numpy as np

    n = 5_000
    impact = np.concatenate([[10**6], np.arange(n - 1, 0, -1)])
    term, doc = np.repeat([0, 1], n), np.tile(np.arange(n), 2)
    block = search.Block(n, 2, term, doc, np.tile(impact, 2))
    reads = []
    impacts = block.impact

    class Watched:
        def __getitem__(self, at):
            reads.append(np.size(at))
            return impacts[at]

    block.impact = Watched()
    found, scores = block.best(np.array([0, 1]), 1, 0)
    assert (found.tolist(), scores.tolist()) == ([0], [2 * 10**6])
    assert sum(reads) < 100
