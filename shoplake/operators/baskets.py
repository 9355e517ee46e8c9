"""Market-basket analysis: products bought together in a session, frequent
itemsets of buyers and association rules.

Pairs are counted from distinct (basket, product) rows after dropping
products that occur in fewer baskets than a qualifying pair needs.  Small
baskets emit their pairs; large baskets are only probed for candidate
pairs, so one huge basket never emits the square of its size.  Itemsets
of every size come from Spark MLlib's parallel FP-growth.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import PURCHASE

MIN_PAIR_SESSIONS = 2
MIN_SUPPORT = 0.001
MIN_ITEMSET_BASKETS = 2
MIN_CONFIDENCE = 0.1


def _purchases(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_type") == F.lit(PURCHASE))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b, basket) for every basket holding both products
    (a < b), from distinct (basket, product) rows."""
    return (
        baskets.withColumnRenamed("product", "product_a")
        .join(baskets.withColumnRenamed("product", "product_b"), "basket")
        .filter(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b", "basket")
    )


def co_purchase_pairs(clean: DataFrame, min_sessions: int = MIN_PAIR_SESSIONS) -> DataFrame:
    """Product pairs (a < b) bought together in at least ``min_sessions``
    sessions: the number of such sessions and the distinct users among
    those sessions' purchase rows."""
    buys = _purchases(clean).filter(F.col("user_session").isNotNull())
    baskets = buys.select(F.col("user_session").alias("basket"), F.col("product_id").alias("product")).distinct()
    frequent = baskets.groupBy("product").agg(F.count("*").alias("_baskets")).filter(
        F.col("_baskets") >= min_sessions
    )
    kept = baskets.join(frequent.select("product"), "product", "left_semi")
    in_basket = basket_pairs(kept)
    counted = in_basket.groupBy("product_a", "product_b").agg(F.count("*").alias("sessions")).filter(
        F.col("sessions") >= min_sessions
    )
    session_users = buys.select(F.col("user_session").alias("basket"), "user_id").distinct()
    users = (
        in_basket.join(counted.select("product_a", "product_b"), ["product_a", "product_b"], "left_semi")
        .join(session_users, "basket")
        .groupBy("product_a", "product_b")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return counted.join(users, ["product_a", "product_b"]).select("product_a", "product_b", "sessions", "users")


def buyer_baskets(clean: DataFrame) -> DataFrame:
    """One row per buyer: the distinct products they bought, as an array."""
    return _purchases(clean).groupBy("user_id").agg(F.collect_set("product_id").alias("items"))


def _fp_growth(baskets: DataFrame, min_support: float, min_baskets: int, min_confidence: float):
    n = baskets.count()
    min_count = max(min_baskets, math.ceil(Decimal(str(min_support)) * n))
    # FP-growth keeps sets in at least ceil(support * n) baskets; half a
    # basket below the target count makes that ceiling exactly min_count.
    if min_count > n:
        baskets, support = baskets.limit(0), 1.0  # no set can be in enough baskets
    else:
        support = (min_count - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return model, n


def frequent_itemsets(clean: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set bought by at least max(2, ceil(min_support * N))
    buyers, N the number of buyers; items ascending."""
    baskets = buyer_baskets(clean)
    if baskets.limit(1).count() == 0:
        return baskets.select(F.col("items"), F.lit(0).cast("long").alias("freq")).limit(0)
    model, _ = _fp_growth(baskets, min_support, MIN_ITEMSET_BASKETS, MIN_CONFIDENCE)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(
    clean: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules 'buyers of the antecedent also buy the consequent' from the
    frequent itemsets, with confidence at least ``min_confidence``, lift and
    support."""
    baskets = buyer_baskets(clean)
    empty = baskets.select(
        F.col("items").alias("antecedent"),
        F.lit(None).cast("long").alias("consequent"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("double").alias("lift"),
        F.lit(None).cast("double").alias("support"),
    ).limit(0)
    if baskets.limit(1).count() == 0:
        return empty
    model, _ = _fp_growth(baskets, min_support, MIN_ITEMSET_BASKETS, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


# DuckDB reference for tests, over a ``shop_events`` view.
CO_PURCHASE_PAIRS_SQL = CLEAN_EVENTS_CTE + """
, buys AS (SELECT * FROM clean_events WHERE event_type = 'purchase' AND user_session IS NOT NULL),
baskets AS (SELECT DISTINCT user_session, product_id FROM buys),
pairs AS (
    SELECT a.user_session, a.product_id AS product_a, b.product_id AS product_b
    FROM baskets a JOIN baskets b ON a.user_session = b.user_session AND a.product_id < b.product_id
), counted AS (
    SELECT product_a, product_b, count(*) AS sessions FROM pairs GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.product_a, c.product_b, c.sessions, count(DISTINCT u.user_id) AS users
FROM counted c JOIN pairs p USING (product_a, product_b) JOIN buys u ON u.user_session = p.user_session
GROUP BY c.product_a, c.product_b, c.sessions
"""
