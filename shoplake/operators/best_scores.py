"""The best products of every user under a factor model, without scoring every pair.

A score is the product of a user's and a product's vector.  Most products are
nobody's best, so they are ruled out for whole groups of like-minded users:

1. The favourites of some users, spread evenly, are scored for everyone.  A
   user's n-th best among them is a floor: lower scores cannot be among the best n.
2. A user's vector over that floor gives at least 1 for the products that matter.
   Users are grouped around some of these vectors.  No user of a group can give a
   product more than the group's centre does, plus the group's radius times the
   length of the product's vector.
3. Every group scores the products for which that reaches 1.

The chosen users only decide how much is ruled out, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GUIDES = 1000
USERS_PER_GROUP = 200
# Scores held at once, and the slack for rounding.
SCORES = 4_000_000
SLACK = 1e-5


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64")


def _slices(rows: int, width: int) -> Iterator[slice]:
    step = max(1, SCORES // max(1, width))
    return (slice(at, at + step) for at in range(0, rows, step))


def _favourites(products: DataFrame, guides: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and vectors of the products that are among a guide's best n."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = guides @ _matrix(batch["features"]).T
            top = np.argsort(-scores, axis=1)[:, :n]
            yield pd.DataFrame({
                "guide": np.repeat(np.arange(len(guides)), top.shape[1]),
                "id": batch["id"].to_numpy()[top].ravel(),
                "score": np.take_along_axis(scores, top, 1).ravel(),
            })

    order = Window.partitionBy("guide").orderBy(F.desc("score"), "id")
    chosen = (
        products.mapInPandas(best, "guide int, id int, score double")
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n).select("id").distinct()
    )
    found = products.join(chosen, "id").toPandas().sort_values("id")
    return found["id"].to_numpy(), _matrix(found["features"])


def best_scores(model: ALSModel, bought: DataFrame, n: int) -> DataFrame:
    """u, i and score of at least the best ``n`` products of every user that
    ``bought`` (u, i; distinct) does not list for them; listed ones may be among the rows."""
    users, products = model.userFactors, model.itemFactors
    lists = bought.groupBy(F.col("u").alias("id")).agg(F.collect_list("i").alias("owned"))
    guides = _matrix(users.orderBy(F.xxhash64("id"), "id").limit(GUIDES).toPandas()["features"])
    ids, leaders = _favourites(products, guides, 2 * n)

    def floors(vectors: np.ndarray, owned: list[np.ndarray]) -> np.ndarray:
        scores = vectors @ leaders.T
        row, item = np.repeat(np.arange(len(owned)), [len(o) for o in owned]), np.concatenate([*owned, []])
        place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
        known = ids[place] == item
        scores[row[known], place[known]] = -np.inf
        if len(ids) < n:
            return np.full(len(vectors), -np.inf)
        return np.partition(scores, -n, axis=1)[:, -n] * (1 - SLACK)

    least = floors(guides, [[]] * len(guides))
    count = max(1, min(len(guides), users.count() // USERS_PER_GROUP))
    centres = (guides[least > 0] / least[least > 0, None])[:count]

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(len(batch), len(ids) + len(centres)):
                rows = batch.iloc[part]
                vectors = _matrix(rows["features"])
                owned = [[] if o is None else o for o in rows["owned"]]
                floor = floors(vectors, owned)
                group, reach = np.full(len(rows), -1), np.zeros(len(rows))
                if len(centres):
                    usable = floor > 0
                    scaled = vectors[usable] / floor[usable, None]
                    near = (scaled @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                    group[usable], reach[usable] = near, np.linalg.norm(scaled - centres[near], axis=1)
                yield pd.DataFrame({
                    "group": group, "u": rows["id"], "vector": [v.tobytes() for v in vectors.astype("float32")],
                    "most": [n + len(o) for o in owned], "floor": floor, "reach": reach,
                })

    placed = users.join(lists, "id", "left").mapInPandas(
        grouped, "group int, u int, vector binary, most int, floor double, reach double"
    ).checkpoint()
    groups = placed.groupBy("group").agg(F.max("reach").alias("reach"), F.max("most").alias("most")).toPandas()
    inside, apart = groups[groups["group"] >= 0], groups[groups["group"] < 0]
    numbers, reaches = inside["group"].to_numpy(), inside["reach"].to_numpy()

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, names = _matrix(batch["features"]), batch["id"].to_numpy("int32")
            bound = vectors @ centres[numbers].T + np.linalg.norm(vectors, axis=1)[:, None] * reaches
            packed, keep = vectors.astype("float32"), bound >= 1 - SLACK
            yield pd.DataFrame(
                [(g, names[k].tobytes(), packed[k].tobytes()) for g, k in zip(numbers, keep.T) if k.any()],
                columns=["group", "ids", "vectors"],
            )

    def scored(people: pd.DataFrame, goods: pd.DataFrame) -> pd.DataFrame:
        unpack = lambda column, kind: np.frombuffer(b"".join(column), kind)
        names = unpack(goods["ids"], "int32")
        items = unpack(goods["vectors"], "float32").reshape(len(names), -1).astype("float64")
        vectors = unpack(people["vector"], "float32").reshape(len(people), -1).astype("float64")
        floor, most, found = people["floor"].to_numpy(), people["most"].to_numpy(), []
        for part in _slices(len(people), len(names)):
            scores = vectors[part] @ items.T
            row, item = np.nonzero(scores >= floor[part, None])
            # Added up one by one in single precision, as the model's own recommendations are.
            score = np.zeros(len(row), "float32")
            for ours, theirs in zip(vectors[part].T, items.T):
                score += ours[row].astype("float32") * theirs[item].astype("float32")
            order = np.lexsort((names[item], -score, row))
            row, item, score = row[order], item[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = place < most[part][row]
            found.append(pd.DataFrame({
                "u": people["u"].to_numpy()[part][row[keep]], "i": names[item[keep]], "score": score[keep].astype("float64"),
            }))
        return pd.concat(found)

    best = placed.filter("group >= 0").groupBy("group").cogroup(
        products.mapInPandas(wanted, "group int, ids binary, vectors binary").groupBy("group")
    ).applyInPandas(scored, "u int, i int, score double")
    if apart.empty:
        return best
    # Without a positive floor nothing can be ruled out: these few are scored against every product.
    rest = model.recommendForUserSubset(placed.filter("group < 0").select("u"), int(apart["most"].max()))
    return best.unionByName(
        rest.select("u", F.explode("recommendations").alias("rec"))
        .select("u", F.col("rec.i").alias("i"), F.col("rec.rating").cast("double").alias("score"))
    )
