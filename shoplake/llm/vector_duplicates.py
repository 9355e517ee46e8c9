"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Near-duplicates see nearly the same pivots nearby.  Inverted lists, one per
label and pivot, bring together vectors that share pivots; pairs with enough
shared pivots are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from shoplake.llm.components import connected_components
from shoplake.llm.tables import stored


@lru_cache(maxsize=8)
def pivots(count: int, size: int) -> np.ndarray:
    """``count`` fixed random directions: reference points for any corpus."""
    points = np.random.default_rng(size).standard_normal((count, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def pivots_for(largest: int, per_pivot: int = 32, fewest: int = 64, most: int = 8192) -> int:
    """How many pivots keep the lists of a label of ``largest`` vectors short: a
    power of two.  Beyond ``most``, lists grow and are compared in more pieces."""
    return min(most, max(fewest, 1 << (largest // per_pivot).bit_length()))


def nearest_pivots(vectors: np.ndarray, count: int, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of every unit vector, nearest first."""
    found = np.zeros((len(vectors), nearest), np.int64)
    rows = max(1, (1 << 22) // count)  # distances held at a time
    for at in range(0, len(vectors), rows):
        far = -(vectors[at : at + rows] @ pivots(count, vectors.shape[1]).T)
        near = np.argpartition(far, nearest - 1, axis=1)[:, :nearest]
        order = np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable")
        found[at : at + rows] = np.take_along_axis(near, order, 1)
    return found


def links_of_lists(
    pivot: int, left: np.ndarray, right: np.ndarray, near_left: np.ndarray, near_right: np.ndarray,
    shared: int, min_cosine: float,
) -> np.ndarray:
    """Which rows of two pieces of one pivot's list are near-duplicates.

    A pair that meets in several lists counts in that of its lowest pivot."""
    common = np.zeros((len(left), len(right)), np.int16)
    met = np.zeros(common.shape, bool)
    for l in near_left.T:
        same = np.zeros(common.shape, bool)
        for r in near_right.T:
            same |= l[:, None] == r
        common += same
        met |= same & (l < pivot)[:, None]
    a, b = np.nonzero((common >= shared) & ~met)
    found = np.zeros(common.shape, bool)
    for at in range(0, len(a), 1 << 14):
        i, j = a[at : at + (1 << 14)], b[at : at + (1 << 14)]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= min_cosine
    return found


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each id of ``left`` then ``right``, the smallest id it reaches
    through the links between them."""
    roots_l, roots_r = left.copy(), right.copy()
    rows, columns = np.nonzero(linked)
    while True:
        before = roots_l.copy(), roots_r.copy()
        np.minimum.at(roots_l, rows, roots_r[columns])
        np.minimum.at(roots_r, columns, roots_l[rows])
        if (before[0] == roots_l).all() and (before[1] == roots_r).all():
            return np.concatenate([roots_l, roots_r])


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    pivot_count: int | None = None,
    nearest: int = 8,
    shared: int = 3,
    piece: int = 512,
) -> DataFrame:
    """Returns id_col, n_links, component_id and kept for every row.

    Vectors of one label and length link when their cosine is at least
    ``min_cosine`` and they share ``shared`` of their ``nearest`` pivots out of
    ``pivot_count``; the tests measure how many links that finds.  Unless it is
    given, the number of pivots grows with the largest label, so that lists stay
    short.  component_id is the smallest id reachable by links; kept marks the
    vector of that id.  A row without an id links with nothing and has neither.

    A vector that is NULL, zero or not finite throughout links with nothing,
    nor does one with a NULL label.  Ids are whole numbers; rows that repeat an
    id count as one vector each and share their links.  A long list is cut into
    pieces of about ``piece`` vectors, whose pairs are compared in any task."""
    listed = nearest - shared + 1
    long = lambda c: F.col(c).cast("long")
    rows = vectors.select(long(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    if pivot_count is None:
        sizes = rows.filter("label IS NOT NULL").groupBy("label").agg(F.count("*").alias("n"))
        pivot_count = pivots_for(sizes.agg(F.max("n")).first()[0] or 0)
    fields = [StructField("near", ArrayType(IntegerType())), StructField("unit", ArrayType(DoubleType()))]
    described = StructType([*usable.schema.fields[:2], *fields])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part.column(2).flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)  # squares stay finite
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                near = nearest_pivots(unit, pivot_count, nearest)
                lists = [
                    pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.ravel())
                    for a in (near.astype(np.int32), unit)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *lists], names=described.names)

    index = stored(
        usable.mapInArrow(describe, described)
        .withColumn("pivot", F.explode(F.slice(F.sort_array("near"), 1, listed)))
        .withColumn("size", F.size("unit")),
        "pivot-lists",
    )
    key = ["label", "size", "pivot"]
    pieces = index.groupBy(*key).agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    # Every pair of pieces is one group; a vector goes to the groups of its own.
    dealt = (
        index.join(stored(pieces, "pivot-list-sizes"), key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
        .select(*key, "first", "second", "own", "id", "near", "unit")
    )

    def compare(keys: tuple, table: pa.Table) -> pa.Table:
        _, size, pivot, first, second = (k.as_py() for k in keys)
        ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
        near = table.column("near").combine_chunks().flatten().to_numpy().reshape(-1, nearest)
        unit = table.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, size)
        l, r = own == first, own == second
        found = links_of_lists(pivot, unit[l], unit[r], near[l], near[r], shared, min_cosine)
        if first == second:
            found &= ids[l][:, None] != ids[r][None, :]
        counts = found.sum(1) if first == second else np.concatenate([found.sum(1), found.sum(0)])
        both = np.concatenate([ids[l], ids[r]])
        roots = spanning_links(found, ids[l], ids[r])
        n, some = len(counts), counts > 0
        return pa.table({"id": both[:n][some], "root": roots[:n][some], "n": counts[some].astype(np.int64)})

    links = stored(
        dealt.groupBy(*key, "first", "second").applyInArrow(compare, "id long, root long, n long"), "vector-links"
    )
    components = connected_components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    return (
        rows.select("id").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").cast(vectors.schema[id_col].dataType).alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
