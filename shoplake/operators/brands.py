"""Brand reports: a brand-by-month cube, monthly revenue share and rank,
rank movement between months, and buyer overlap between brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.calendar import utc_month_label
from shoplake.operators.baskets import basket_pairs
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.operators.sequence import hour_bucket, order_key, with_previous
from shoplake.schema import PURCHASE


def _purchases(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_type") == F.lit(PURCHASE))


def brand_month_cube(clean: DataFrame) -> DataFrame:
    """Purchase count, buyers and revenue for every (brand, month) present,
    every brand, every month and the grand total.

    A NULL brand or month (no time) is a value of its own; ``brand_all`` and
    ``month_all`` tell a totalled dimension from a NULL value.
    """
    rows = _purchases(clean).withColumn("month", utc_month_label("event_time"))
    return rows.cube("brand", "month").agg(
        F.grouping("brand").cast("boolean").alias("brand_all"),
        F.grouping("month").cast("boolean").alias("month_all"),
        F.count("*").alias("purchase_count"),
        F.count_distinct("user_id").alias("buyers"),
        M.round_money(M.money_sum()).alias("revenue"),
    ).select("brand", "month", "brand_all", "month_all", "purchase_count", "buyers", "revenue")


def _brand_month_revenue(clean: DataFrame) -> DataFrame:
    return (
        _purchases(clean)
        .filter(F.col("brand").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("event_year", "event_month", "brand")
        .agg(M.money_sum().alias("_revenue"))
    )


def brand_monthly_share(clean: DataFrame) -> DataFrame:
    """Each brand's share of its month's branded revenue and its rank that
    month (ties share a rank).  Windows run over one row per brand and month."""
    per = _brand_month_revenue(clean)
    month = Window.partitionBy("event_year", "event_month")
    return per.select(
        "event_year",
        "event_month",
        "brand",
        M.round_money(F.col("_revenue")).alias("revenue"),
        M.money_pct(F.col("_revenue"), F.sum("_revenue").over(month), 2).alias("share_pct"),
        F.rank().over(month.orderBy(F.col("_revenue").desc())).cast("int").alias("revenue_rank"),
    )


def brand_rank_changes(clean: DataFrame) -> DataFrame:
    """Each brand's monthly rank next to its rank in the preceding calendar
    month; the change is positive when the brand climbed."""
    share = brand_monthly_share(clean).select("event_year", "event_month", "brand", "revenue_rank")
    month_index = F.col("event_year") * 12 + F.col("event_month")
    current = share.withColumn("_m", month_index)
    previous = share.select(
        "brand", (month_index + 1).alias("_m"), F.col("revenue_rank").alias("previous_rank")
    )
    return current.join(previous, ["brand", "_m"], "left").select(
        "event_year",
        "event_month",
        "brand",
        "revenue_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("revenue_rank")).cast("int").alias("rank_change"),
    )


def brand_buyer_overlap(clean: DataFrame, min_common: int = 2) -> DataFrame:
    """Pairs of brands with at least ``min_common`` shared buyers, with buyer
    counts and Jaccard similarity (4 decimals).

    Each buyer's distinct brands form a basket; brand pairs come from
    :func:`shoplake.operators.baskets.basket_pairs`, so a buyer of very many
    brands is probed for candidate pairs instead of emitting all of them.
    """
    bought = _purchases(clean).filter(F.col("brand").isNotNull()).select("user_id", "brand").distinct()
    baskets = bought.select(F.col("user_id").alias("basket"), F.col("brand").alias("product"))
    pairs = (
        basket_pairs(baskets)
        .groupBy(F.col("product_a").alias("brand_a"), F.col("product_b").alias("brand_b"))
        .agg(F.count("*").alias("common_buyers"))
        .filter(F.col("common_buyers") >= min_common)
    )
    sizes = bought.groupBy("brand").agg(F.count("*").alias("buyers"))
    sa = sizes.select(F.col("brand").alias("brand_a"), F.col("buyers").alias("buyers_a"))
    sb = sizes.select(F.col("brand").alias("brand_b"), F.col("buyers").alias("buyers_b"))
    union = F.col("buyers_a") + F.col("buyers_b") - F.col("common_buyers")
    jaccard = F.round(
        F.try_divide(F.col("common_buyers").cast(M.COUNT_RATIO), union.cast(M.COUNT_RATIO)), 4
    ).cast("double")
    return pairs.join(sa, "brand_a").join(sb, "brand_b").select(
        "brand_a", "brand_b", "buyers_a", "buyers_b", "common_buyers", jaccard.alias("jaccard")
    )


def brand_switching(clean: DataFrame) -> DataFrame:
    """How buyers move between brands: within each buyer's timed purchases
    of one category code (ordered by time, then brand, then product), every
    purchase whose previous purchase in that category carried another brand
    is a switch from that brand to this one.  Per (from_brand, to_brand):
    switches and distinct buyers.

    The previous purchase comes from the skew-safe sequence operator, so a
    buyer with a very long purchase history is spread over time buckets.
    """
    buys = _purchases(clean).filter(
        F.col("event_time").isNotNull() & F.col("brand").isNotNull() & F.col("category_code").isNotNull()
    )
    order = order_key("event_time", "brand", "product_id")
    with_prev = with_previous(buys, ["user_id", "category_code"], order, hour_bucket(), ["brand"], "_prev")
    moves = with_prev.filter(F.col("_prev").isNotNull() & (F.col("_prev.brand") != F.col("brand")))
    return moves.groupBy(F.col("_prev.brand").alias("from_brand"), F.col("brand").alias("to_brand")).agg(
        F.count("*").alias("switches"), F.count_distinct("user_id").alias("buyers")
    )


# DuckDB references for tests, over a ``shop_events`` view.
BRAND_MONTH_CUBE_SQL = CLEAN_EVENTS_CTE + f"""
SELECT brand, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
       grouping(brand) = 1 AS brand_all,
       grouping(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m')) = 1 AS month_all,
       count(*) AS purchase_count, count(DISTINCT user_id) AS buyers,
       {S.money_total("price")} AS revenue
FROM clean_events WHERE event_type = 'purchase'
GROUP BY CUBE (brand, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m'))
"""

_BRAND_MONTH = """
, per AS (
    SELECT event_year, event_month, brand, sum(CAST(price AS DECIMAL(30, 9))) AS r
    FROM clean_events
    WHERE event_type = 'purchase' AND brand IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT event_year, event_month, brand, CAST(round(r, 2) AS DOUBLE) AS revenue,
           CAST(round(CAST(r AS DECIMAL(38, 9)) * 100
                      / sum(r) OVER (PARTITION BY event_year, event_month), 2) AS DOUBLE) AS share_pct,
           CAST(rank() OVER (PARTITION BY event_year, event_month ORDER BY r DESC) AS INTEGER)
               AS revenue_rank
    FROM per
)"""

BRAND_MONTHLY_SHARE_SQL = CLEAN_EVENTS_CTE + _BRAND_MONTH + """
SELECT * FROM shares
"""

BRAND_RANK_CHANGES_SQL = CLEAN_EVENTS_CTE + _BRAND_MONTH + """
SELECT c.event_year, c.event_month, c.brand, c.revenue_rank, p.revenue_rank AS previous_rank,
       p.revenue_rank - c.revenue_rank AS rank_change
FROM shares c LEFT JOIN shares p
  ON p.brand = c.brand AND p.event_year * 12 + p.event_month + 1 = c.event_year * 12 + c.event_month
"""

BRAND_BUYER_OVERLAP_SQL = CLEAN_EVENTS_CTE + """
, bought AS (SELECT DISTINCT user_id, brand FROM clean_events
             WHERE event_type = 'purchase' AND brand IS NOT NULL),
sizes AS (SELECT brand, count(*) AS buyers FROM bought GROUP BY brand),
pairs AS (
    SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.brand < b.brand
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT brand_a, brand_b, sa.buyers AS buyers_a, sb.buyers AS buyers_b, common_buyers,
       CAST((2 * common_buyers * 10000 + (sa.buyers + sb.buyers - common_buyers))
            // (2 * (sa.buyers + sb.buyers - common_buyers)) AS DOUBLE) / 10000 AS jaccard
FROM pairs JOIN sizes sa ON sa.brand = brand_a JOIN sizes sb ON sb.brand = brand_b
"""

BRAND_SWITCHING_SQL = CLEAN_EVENTS_CTE + """
, ordered AS (
    SELECT user_id, brand,
           lag(brand) OVER (PARTITION BY user_id, category_code ORDER BY event_time, brand, product_id) AS prev
    FROM clean_events
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND brand IS NOT NULL
      AND category_code IS NOT NULL
)
SELECT prev AS from_brand, brand AS to_brand, count(*) AS switches, count(DISTINCT user_id) AS buyers
FROM ordered WHERE prev IS NOT NULL AND prev <> brand GROUP BY 1, 2
"""
