"""Find toxic passages and score documents by them.

Words get log-odds between toxic and clean documents, smoothed by a Dirichlet
prior that is proportional to how common a word is.  A linear scan finds every
maximal-scoring segment of a text.  A segment's score is compared with what
chance gives in a text of that length, which follows an extreme-value law, and
a logistic curve turns the evidence of all significant segments into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from shoplake.llm.tables import labelled_sample, stored

WORD = re.compile(r"[^\W\d_]+")
#: Longer words also count under their beginning, which scores unseen forms.
STEM = 5


@dataclass
class ToxicityModel:
    """Word weights (stems end in ``*``), the weight of all other words, and
    the curve from evidence to probability."""

    weights: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    intercept: float = -5.0
    slope: float = 1.0

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and every maximal-scoring segment as (first
        character, character after the last, score), by position."""
        lower = text.lower()
        if len(lower) != len(text):  # a few letters grow in lower case
            lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        words = WORD.findall(lower)
        if not any(w in self.weights or w[:STEM] + "*" in self.weights for w in set(words)):
            return len(words), []
        hits = []
        for at, word in enumerate(WORD.finditer(lower)):
            w = self.weights.get(word[0], self.weights.get(word[0][:STEM] + "*"))
            if w is not None:
                hits.append((at, w, word.start(), word.end()))
        return len(words), maximal_segments(hits, self.other)

    def evidence(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed score of the significant segments beyond chance, and these.

        The best segment of n random words exceeds log(n) about once; scores
        are log-odds, so the excess is the log of one over the p-value."""
        n, found = self.segments(text)
        chance = math.log(max(n, 1))
        found = [s for s in found if s[2] > chance]
        return sum(s - chance for _, _, s in found), found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * math.log1p(evidence)))))


def maximal_segments(
    hits: Sequence[tuple[int, float, int, int]], other: float
) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text in one pass.

    ``hits`` are (word number, weight, start, end) of weighted words; every
    word between two of them weighs ``other``, which is negative."""
    # Each candidate: score before it, score up to its end, start, end, and the
    # number of the nearest candidate that starts lower (or -1).
    stack: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, weight, start, end in hits:
        total += other * (at - last - 1)
        before, total, last = total, total + weight, at
        if weight <= 0:
            continue
        # The nearest candidate that starts lower absorbs what follows it, if
        # the new end is higher than its own.  Following the links, no candidate
        # is passed twice.
        j = len(stack) - 1
        while j >= 0:
            if stack[j][0] >= before:
                j = stack[j][4]
            elif stack[j][1] < total:
                before, _, start, _, j_next = stack[j]
                del stack[j:]
                j = j_next
            else:
                break
        stack.append((before, total, start, end, j))
    return [(start, end, high - low) for low, high, start, end, _ in stack]


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    prior_words: float = 10_000,
    min_z: float = 2.5,
) -> ToxicityModel:
    """Learn a model from at most ``sample_rows`` labelled documents.

    ``labels`` has id_col and a 0/1 ``label_col``.  ``prior_words`` is the
    weight of the prior in words; only words whose log-odds are ``min_z``
    standard deviations above zero are kept.  Without documents of both kinds
    the model finds nothing and gives every text the same probability."""
    sample = stored(labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows).select("text", "label"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall(text.lower()))
                seen[label != 0].update(words)
                seen[label != 0].update({w[:STEM] + "*" for w in words if len(w) >= STEM})
            words = list(seen[0].keys() | seen[1].keys())
            counts = [pa.array([s[w] for w in words], pa.int64()) for s in seen]
            yield pa.RecordBatch.from_arrays([pa.array(words), *counts], names=["word", "clean", "toxic"])

    counts = stored(
        sample.mapInArrow(count, "word string, clean bigint, toxic bigint")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "toxicity-words",
    )
    clean, toxic = counts.filter(~F.col("word").endswith("*")).agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return ToxicityModel(intercept=math.log((share + 1e-3) / (1 - share + 1e-3)))
    prior = F.lit(prior_words) * (F.col("clean") + F.col("toxic")) / (clean + toxic)
    odds = lambda n, of: F.log((n + prior) / (of + prior_words - n - prior))
    z = F.col("odds") / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    # Few of the sample's words differ this much between the classes.
    kept = (
        counts.withColumn("odds", odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean))
        .filter(z >= min_z).select("word", "odds", "clean", "toxic").collect()
    )
    in_clean = sum(r.clean for r in kept if r.word[-1] != "*") / clean
    in_toxic = sum(r.toxic for r in kept if r.word[-1] != "*") / toxic
    other = min(-0.01, math.log(max(1 - in_toxic, 1e-6) / max(1 - in_clean, 1e-6)))
    model = ToxicityModel({r.word: r.odds for r in kept}, other)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.evidence(t)[0] for t in batch.column(0).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["evidence", "label"])

    fit = sample.mapInArrow(measure, "evidence double, label int").toPandas()  # at most sample_rows
    model.intercept, model.slope = logistic(np.log1p(fit["evidence"].to_numpy()), fit["label"].to_numpy() != 0)
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method; the
    ridge keeps the slope finite where the classes do not overlap."""
    features, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    penalty = np.array([1e-3, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        gradient = features.T @ (p - y) + penalty * w
        hessian = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Returns id_col, score (probability of being toxic) and passages, an
    array of (start, end, score) with character positions, for every row.

    NULL and empty texts have no passages and get the lowest score."""
    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("score", DoubleType()),
            StructField("passages", ArrayType(StructType(
                [StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]
            ))),
        ]
    )
    passages = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([model.probability(e) for e, _ in found], pa.float64()),
                    pa.array([[dict(zip(("start", "end", "score"), s)) for s in p] for _, p in found], passages),
                ],
                names=schema.names,
            )

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(score, schema)


def without_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; columns stay."""
    # Only texts go to Python; the other columns wait in the JVM.
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(model.evidence(t.as_py() or "")[0]) < threshold for t in texts], pa.bool_())

    return docs.filter(clean(F.col(text_col).cast("string")))
