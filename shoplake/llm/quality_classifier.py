"""Score documents by a quality classifier learned from labels.

Every text becomes a few statistics of its characters, words and lines.
Random Fourier features turn these into coordinates whose inner products
approximate a Gaussian kernel, so that a linear ridge regression on them can
follow curved class borders.  The regression needs only sums over the labelled
rows, which every task adds up for its own.  An isotonic curve turns its output
into a probability; it is fitted on scores from regressions that have not seen
the row's own part of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplake.llm.tables import by_bytes, labelled_sample, stored

#: Groups of bytes whose shares of a text are features.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n",
    b".,;:'\"()-", b"!?", b"#*$%&|<>", b"/\\@_=+~^`{}[]", bytes(range(128, 256)),
)
GROUP_OF_BYTE = np.array([[b in group for group in BYTE_GROUPS] for b in range(256)], float)
N_STATISTICS = len(BYTE_GROUPS) + 10


def text_statistics(text: str) -> list[float]:
    """Statistics of a whole text; those of an empty text are all zero."""
    data = text.encode("utf-8", "surrogatepass")
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts @ GROUP_OF_BYTE / len(data)
    some = counts[counts > 0] / len(data)
    lines = [line for line in text.split("\n") if line]
    n, distinct = len(words), set(words)
    return [
        *shares,
        math.log1p(n),
        len(text) / n,
        len(distinct) / n,
        math.log1p(len(distinct)) / math.log1p(n),
        sum(map(eq, words, words[1:])) / n,  # words that repeat the one before
        sum(w.isalpha() for w in distinct) / len(distinct),
        max(map(len, distinct)) ** 0.5,
        float(-(some * np.log2(some)).sum()),
        1 - len(set(lines)) / len(lines),
        math.log1p(n / len(lines)),
    ]


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features, the regression's weights
    (the last one is the constant) and the curve to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, texts: list[str | None]) -> np.ndarray:
        statistics = np.array([text_statistics(t or "") for t in texts]).reshape(-1, N_STATISTICS)
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.probability)


def _ridge(products: np.ndarray, ridge: float) -> np.ndarray:
    """Weights from the summed products of (features, label) with itself."""
    a, b = products[:-1, :-1], products[:-1, -1]
    return np.linalg.solve(a + ridge * np.eye(len(a)), b)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 100_000,
    n_features: int = 384,
    ridge: float = 0.1,
    folds: int = 5,
    seed: int = 7,
) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents.

    ``labels`` has id_col and a 0/1 ``label_col``; rows with a NULL in either
    are left out.  If the sample lacks one of the two labels, every text gets
    the share of ones in it (one half without any row)."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0):
            rows = [text_statistics(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), *batch.columns[1:]], names=["x", "label", "fold"]
            )

    fold = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds)).cast("int")
    rows = stored(
        sample.select("text", F.col("label").cast("double"), fold.alias("fold"))
        .mapInArrow(measure, "x array<double>, label double, fold int"),
        "quality-statistics",
    )
    each = range(N_STATISTICS)
    totals = rows.agg(
        F.count("*"), F.avg("label"),
        F.array(*[F.avg(F.col("x")[i]) for i in each]), F.array(*[F.stddev_pop(F.col("x")[i]) for i in each]),
    ).first()
    n, share = totals[0], totals[1]
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.zeros(N_STATISTICS), scale=np.ones(N_STATISTICS),
        directions=rng.normal(0, 1 / math.sqrt(N_STATISTICS), (N_STATISTICS, n_features)),
        phases=rng.uniform(0, 2 * math.pi, n_features), weights=np.zeros(n_features + 1),
        raw=np.zeros(1), probability=np.array([0.5 if share is None else share]),
    )
    if not n or share in (0, 1):
        return model
    model.mean, model.scale = np.array(totals[2]), np.maximum(np.array(totals[3]), 1e-6)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x, label, part = _columns(batch)
            both = np.hstack([model.features(x), label[:, None]])
            for f in np.unique(part):
                of_fold = both[part == f]
                sums[int(f)] = sums.get(int(f), 0) + of_fold.T @ of_fold
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                names=["fold", "products"],
            )

    # One matrix per fold and task reaches the driver; one task per fold at most.
    summed = np.zeros((folds, n_features + 2, n_features + 2))
    for r in rows.repartition(folds, "fold").mapInArrow(products, "fold int, products binary").toLocalIterator():
        summed[r.fold] += np.frombuffer(r.products).reshape(summed.shape[1:])
    total = summed.sum(0)
    model.weights = _ridge(total, ridge)
    unseen = np.array([_ridge(total - part, ridge) for part in summed])

    def cross_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _, part = _columns(batch)
            raw = (model.features(x) * unseen[part]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["raw", "label"])

    # Rows with close scores share a point of the curve, which stays small.
    points = (
        rows.mapInArrow(cross_scores, "raw double, label double")
        .groupBy(F.round("raw", 3).alias("raw")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    curve = IsotonicRegression(weightCol="weight").fit(
        points.select(array_to_vector(F.array("raw")).alias("features"), "label", "weight")
    )
    model.raw, model.probability = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
    return x, batch.column(1).to_numpy(), batch.column(2).to_numpy()


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Returns id_col and score, the probability of label 1, for every row.

    NULL texts score like empty ones; rows that repeat are scored each."""
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            scores = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(score, schema)
