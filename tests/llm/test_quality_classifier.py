"""The quality classifier on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest

from shoplake.llm.quality_classifier import score_quality, train


def made_up(i: int) -> tuple[str, int]:
    """A plain text, or junk of one of three kinds, and its label."""
    rng = random.Random(i)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for _ in range(rng.randint(20, 120))]
    if i % 4:
        return " ".join(words) + ".", 1
    junk = [lambda w: w + "***", lambda w: w.upper() + "!!", lambda w: words[0]][rng.randrange(3)]
    return " ".join(map(junk, words)), 0


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, *made_up(i)) for i in range(900)]
    # Columns named like the operator's own must not disturb it.
    docs = spark.createDataFrame([(i, t, 1.0, 2) for i, t, _ in rows], "doc_id long, text string, label double, fold int")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, x int")
    return docs.repartition(3), labels, dict((i, q) for i, _, q in rows)


def test_held_out_accuracy(tables):
    docs, labels, truth = tables
    scored = score_quality(docs, train(docs, labels.filter("doc_id % 3 <> 0"))).collect()
    held = [(r.score, truth[r.doc_id]) for r in scored if r.doc_id % 3 == 0]
    assert len(scored) == 900 and len(held) == 300
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((s >= 0.3) == (q == 1) for s, q in held) >= 290
    # Scores are probabilities: their mean is near the share of ones.
    assert abs(sum(s for s, _ in held) / 300 - 0.75) < 0.05


def test_reruns_agree(tables):
    docs, labels, _ = tables
    one, two = ({r.doc_id: r.score for r in score_quality(docs, train(docs, labels)).collect()} for _ in range(2))
    assert all(abs(one[i] - two[i]) < 1e-6 for i in one)


def test_odd_rows_and_missing_labels(spark, tables):
    docs, labels, _ = tables
    odd = [(None, None), (1, ""), (1, " \n"), (2, "one"), (2, "one"), (3, "x" * 300_000), (4, "\n".join(["same line"] * 50))]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    no_label = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    model = train(docs, labels.unionByName(no_label.selectExpr("*", "0 AS x")))
    scored = score_quality(table, model).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(i) for i, _ in odd)
    assert all(0 <= r.score <= 1 for r in scored)
    blank = {round(r.score, 6) for r in scored if r.doc_id in (None, 1)}
    assert len(blank) == 1
    assert score_quality(table.limit(0), model).isEmpty()
    for few, share in ((no_label, 0.5), (labels.filter("quality = 1").drop("x"), 1.0)):
        assert {r.score for r in score_quality(table, train(docs, few)).collect()} == {share}
