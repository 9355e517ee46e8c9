"""Funnels beyond the global one: per month, per top-level category, the
sequential per-product funnel, cart abandonment, product conversion and time
to purchase.

Per-user figures are computed by grouping on (user, ...) first, so a user
with a huge history is reduced by map-side partial aggregation before any
shuffle; no user's rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.calendar import whole_seconds_between
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.operators.reports import funnel_figures
from shoplake.schema import CART, PURCHASE, REMOVE, VIEW


def _stage_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "view_to_cart_pct": M.count_pct("cart_users", "view_users", 2),
            "cart_to_purchase_pct": M.count_pct("purchase_users", "cart_users", 2),
        }
    )


def monthly_funnel(clean: DataFrame) -> DataFrame:
    """The user funnel per (year, month), the NULL month included.

    Stages are independent sets of users, so ratios may exceed 100.
    """
    per_user = clean.groupBy("event_year", "event_month", "user_id").agg(
        M.views().alias("view_count"), M.carts().alias("cart_count"), M.purchases().alias("purchase_count")
    )
    return _stage_ratios(funnel_figures(per_user, "event_year", "event_month"))


def top_level(code: str = "category_code"):
    """Text before the first '.' of a category code."""
    return F.substring_index(F.col(code), ".", 1)


def category_funnel(clean: DataFrame) -> DataFrame:
    """The user funnel per top-level category (rows with a category code)."""
    per_user = (
        clean.filter(F.col("category_code").isNotNull())
        .withColumn("level1", top_level())
        .groupBy("level1", "user_id")
        .agg(M.views().alias("view_count"), M.carts().alias("cart_count"), M.purchases().alias("purchase_count"))
    )
    return _stage_ratios(funnel_figures(per_user, "level1"))


def _first_times(clean: DataFrame) -> DataFrame:
    """Per (user, product): earliest view, earliest and latest cart, earliest
    and latest purchase, latest removal.  Rows without a time are ignored."""
    t = F.col("event_time")

    def of(kind: str):
        return F.col("event_type") == F.lit(kind)

    return (
        clean.filter(t.isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.min(F.when(of(VIEW), t)).alias("first_view"),
            F.count_if(of(CART)).alias("cart_count"),
            F.max(F.when(of(CART), t)).alias("last_cart"),
            F.min(F.when(of(PURCHASE), t)).alias("first_purchase"),
            F.max(F.when(of(PURCHASE), t)).alias("last_purchase"),
            F.max(F.when(of(REMOVE), t)).alias("last_removal"),
        )
    )


def ordered_product_funnel(clean: DataFrame) -> DataFrame:
    """One row: (user, product) pairs that viewed, then carted at or after the
    first view, then bought at or after that cart; stages are nested.

    The first cart at or after the first view, and a purchase at or after
    it, need the first view of the pair; it is joined to the cart and
    purchase rows only, which are a small share of the events.
    """
    timed = clean.filter(F.col("event_time").isNotNull())
    t = F.col("event_time")
    views = timed.filter(F.col("event_type") == F.lit(VIEW)).groupBy("user_id", "product_id").agg(
        F.min(t).alias("first_view")
    )
    carts = timed.filter(F.col("event_type") == F.lit(CART)).select("user_id", "product_id", t.alias("cart_time"))
    buys = timed.filter(F.col("event_type") == F.lit(PURCHASE)).select("user_id", "product_id", t.alias("buy_time"))
    first_cart = (
        carts.join(views, ["user_id", "product_id"])
        .filter(F.col("cart_time") >= F.col("first_view"))
        .groupBy("user_id", "product_id")
        .agg(F.min("cart_time").alias("first_cart"))
    )
    bought = (
        buys.join(first_cart, ["user_id", "product_id"])
        .filter(F.col("buy_time") >= F.col("first_cart"))
        .select("user_id", "product_id")
        .distinct()
    )
    counts = [
        views.agg(F.count("*").alias("n")).select(F.lit(1).alias("stage"), "n"),
        first_cart.agg(F.count("*").alias("n")).select(F.lit(2).alias("stage"), "n"),
        bought.agg(F.count("*").alias("n")).select(F.lit(3).alias("stage"), "n"),
    ]
    stages = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return stages.agg(
        F.sum(F.when(F.col("stage") == 1, F.col("n"))).cast("long").alias("viewed_pairs"),
        F.sum(F.when(F.col("stage") == 2, F.col("n"))).cast("long").alias("carted_pairs"),
        F.sum(F.when(F.col("stage") == 3, F.col("n"))).cast("long").alias("bought_pairs"),
    ).select(
        "viewed_pairs",
        "carted_pairs",
        "bought_pairs",
        M.count_pct("carted_pairs", "viewed_pairs", 2).alias("view_to_cart_pct"),
        M.count_pct("bought_pairs", "carted_pairs", 2).alias("cart_to_purchase_pct"),
    )


def cart_abandonment(clean: DataFrame) -> DataFrame:
    """Per (user, product) with a timed cart: whether a purchase or a removal
    happened at or after the last cart; abandoned when neither did.  Views, most
    of the events, don't matter."""
    later = clean.filter(F.col("event_type").isin(CART, PURCHASE, REMOVE))
    pairs = _first_times(later).filter(F.col("cart_count") > 0)
    bought = F.coalesce(F.col("last_purchase") >= F.col("last_cart"), F.lit(False))
    removed = F.coalesce(F.col("last_removal") >= F.col("last_cart"), F.lit(False))
    return pairs.select(
        "user_id",
        "product_id",
        "cart_count",
        F.col("last_cart").alias("last_cart_time"),
        bought.alias("bought_after"),
        removed.alias("removed_after"),
        (~bought & ~removed).alias("abandoned"),
    )


def time_to_purchase(clean: DataFrame) -> DataFrame:
    """Per (user, product) with a timed purchase: first purchase, the first
    view at or before it, and the seconds between (NULL without such a view)."""
    pairs = _first_times(clean).filter(F.col("first_purchase").isNotNull())
    first_view = F.when(F.col("first_view") <= F.col("first_purchase"), F.col("first_view"))
    return pairs.select(
        "user_id",
        "product_id",
        first_view.alias("first_view_time"),
        F.col("first_purchase").alias("first_purchase_time"),
        whole_seconds_between(F.col("first_purchase"), first_view).alias("seconds_to_purchase"),
    )


def product_conversion(clean: DataFrame) -> DataFrame:
    """Per product: rows by type, viewers, buyers and the share of viewers who
    also bought it (2 decimals, NULL without viewers).

    Grouping by (product, user) first turns the distinct-user counts into
    plain conditional counts.
    """
    per_user = clean.groupBy("product_id", "user_id").agg(
        M.views().alias("v"), M.carts().alias("c"), M.purchases().alias("p")
    )
    return per_user.groupBy("product_id").agg(
        F.sum("v").cast("long").alias("view_count"),
        F.sum("c").cast("long").alias("cart_count"),
        F.sum("p").cast("long").alias("purchase_count"),
        F.count_if(F.col("v") > 0).alias("viewers"),
        F.count_if(F.col("p") > 0).alias("buyers"),
        F.count_if((F.col("v") > 0) & (F.col("p") > 0)).alias("_both"),
    ).select(
        "product_id",
        "view_count",
        "cart_count",
        "purchase_count",
        "viewers",
        "buyers",
        M.count_pct("_both", "viewers", 2).alias("viewer_purchase_pct"),
    )


# DuckDB references for tests, over a ``shop_events`` view.

_STAGE_USERS = """
       count(*) AS total_users,
       count(*) FILTER (WHERE v > 0) AS view_users,
       count(*) FILTER (WHERE c > 0) AS cart_users,
       count(*) FILTER (WHERE p > 0) AS purchase_users"""
_PER_USER = """
       count(*) FILTER (WHERE event_type = 'view') AS v,
       count(*) FILTER (WHERE event_type = 'cart') AS c,
       count(*) FILTER (WHERE event_type = 'purchase') AS p"""
_RATIOS = f"""
       {S.count_pct("cart_users", "view_users", 2)} AS view_to_cart_pct,
       {S.count_pct("purchase_users", "cart_users", 2)} AS cart_to_purchase_pct"""

MONTHLY_FUNNEL_SQL = CLEAN_EVENTS_CTE + f"""
, per_user AS (SELECT event_year, event_month, user_id, {_PER_USER}
               FROM clean_events GROUP BY ALL),
stages AS (SELECT event_year, event_month, {_STAGE_USERS} FROM per_user GROUP BY ALL)
SELECT *, {_RATIOS} FROM stages
"""

CATEGORY_FUNNEL_SQL = CLEAN_EVENTS_CTE + f"""
, per_user AS (SELECT split_part(category_code, '.', 1) AS level1, user_id, {_PER_USER}
               FROM clean_events WHERE category_code IS NOT NULL GROUP BY ALL),
stages AS (SELECT level1, {_STAGE_USERS} FROM per_user GROUP BY ALL)
SELECT *, {_RATIOS} FROM stages
"""

_PAIR_TIMES = """
, pair_times AS (
    SELECT user_id, product_id,
           min(event_time) FILTER (WHERE event_type = 'view') AS first_view,
           count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
           max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart,
           min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase,
           max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase,
           max(event_time) FILTER (WHERE event_type = 'remove_from_cart') AS last_removal
    FROM clean_events WHERE event_time IS NOT NULL
    GROUP BY user_id, product_id
)"""

ORDERED_PRODUCT_FUNNEL_SQL = CLEAN_EVENTS_CTE + f"""
{_PAIR_TIMES}, staged AS (
    SELECT p.user_id, p.product_id, p.first_view,
           (SELECT min(c.event_time) FROM clean_events c
             WHERE c.user_id = p.user_id AND c.product_id = p.product_id
               AND c.event_type = 'cart' AND c.event_time >= p.first_view) AS first_cart
    FROM pair_times p WHERE p.first_view IS NOT NULL
), counted AS (
    SELECT count(*) AS viewed_pairs,
           count(first_cart) AS carted_pairs,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM clean_events b
               WHERE b.user_id = s.user_id AND b.product_id = s.product_id
                 AND b.event_type = 'purchase' AND b.event_time >= s.first_cart)) AS bought_pairs
    FROM staged s
)
SELECT viewed_pairs, carted_pairs, bought_pairs,
       {S.count_pct("carted_pairs", "viewed_pairs", 2)} AS view_to_cart_pct,
       {S.count_pct("bought_pairs", "carted_pairs", 2)} AS cart_to_purchase_pct
FROM counted
"""

CART_ABANDONMENT_SQL = CLEAN_EVENTS_CTE + f"""
{_PAIR_TIMES}
SELECT user_id, product_id, cart_count, last_cart AS last_cart_time,
       coalesce(last_purchase >= last_cart, false) AS bought_after,
       coalesce(last_removal >= last_cart, false) AS removed_after,
       NOT coalesce(last_purchase >= last_cart, false) AND NOT coalesce(last_removal >= last_cart, false)
           AS abandoned
FROM pair_times WHERE cart_count > 0
"""

TIME_TO_PURCHASE_SQL = CLEAN_EVENTS_CTE + f"""
{_PAIR_TIMES}
SELECT user_id, product_id,
       CASE WHEN first_view <= first_purchase THEN first_view END AS first_view_time,
       first_purchase AS first_purchase_time,
       CASE WHEN first_view <= first_purchase
            THEN CAST(epoch(first_purchase) - epoch(first_view) AS BIGINT) END AS seconds_to_purchase
FROM pair_times WHERE first_purchase IS NOT NULL
"""

PRODUCT_CONVERSION_SQL = CLEAN_EVENTS_CTE + f"""
, per_user AS (SELECT product_id, user_id, {_PER_USER} FROM clean_events GROUP BY ALL)
SELECT product_id, sum(v) AS view_count, sum(c) AS cart_count, sum(p) AS purchase_count,
       count(*) FILTER (WHERE v > 0) AS viewers, count(*) FILTER (WHERE p > 0) AS buyers,
       {S.count_pct("count(*) FILTER (WHERE v > 0 AND p > 0)", "count(*) FILTER (WHERE v > 0)", 2)}
           AS viewer_purchase_pct
FROM per_user GROUP BY product_id
"""
