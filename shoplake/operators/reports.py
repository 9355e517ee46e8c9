"""Report layer: funnel, brand ranking, hourly activity and customer value.

Every figure is a DataFrame, so a report runs as one Spark job and its
numbers can be stored or compared, not just printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import PURCHASE

# Value-tier thresholds: a high-value buyer has at least this many purchases
# and at least this much (rounded) spend; a mid-value buyer at least
# ``MID_FREQUENCY`` purchases.
HIGH_FREQUENCY = 5
HIGH_SPEND = 500
MID_FREQUENCY = 2
TOP_BRANDS = 10


def user_funnel(clean: DataFrame) -> DataFrame:
    """Views, carts and purchases per user over the whole input.

    A user with only removals gets three zeros.
    """
    return clean.groupBy("user_id").agg(
        M.views().alias("view_count"),
        M.carts().alias("cart_count"),
        M.purchases().alias("purchase_count"),
    )


def funnel_figures(per_group_counts: DataFrame, *keys: str) -> DataFrame:
    """Stage users, shares and stage-to-stage ratios from per-user counts.

    ``per_group_counts`` has one row per user (within ``keys``) with
    ``view_count``, ``cart_count`` and ``purchase_count``.  Stages are
    independent sets of users, so a ratio may exceed 100; a ratio is NULL
    when its denominator is 0.
    """
    agg = [
        F.count("*").alias("total_users"),
        F.count_if(F.col("view_count") > 0).alias("view_users"),
        F.count_if(F.col("cart_count") > 0).alias("cart_users"),
        F.count_if(F.col("purchase_count") > 0).alias("purchase_users"),
    ]
    grouped = per_group_counts.groupBy(*keys).agg(*agg) if keys else per_group_counts.agg(*agg)
    return grouped


def funnel_conversion(clean: DataFrame) -> DataFrame:
    """One row: users at each funnel stage, their shares and two ratios."""
    return funnel_figures(user_funnel(clean)).select(
        "total_users",
        "view_users",
        "cart_users",
        "purchase_users",
        M.count_pct("view_users", "total_users", 1).alias("view_pct"),
        M.count_pct("cart_users", "total_users", 1).alias("cart_pct"),
        M.count_pct("purchase_users", "total_users", 1).alias("purchase_pct"),
        M.count_pct("cart_users", "view_users", 2).alias("view_to_cart_pct"),
        M.count_pct("purchase_users", "cart_users", 2).alias("cart_to_purchase_pct"),
    )


def brand_sales(clean: DataFrame) -> DataFrame:
    """Sales of every brand with purchases, highest rounded revenue first.

    Brands are compared exactly as written: case, spaces and Unicode make
    different brands.  Ties in revenue are broken by brand, ascending.
    """
    return (
        clean.filter((F.col("event_type") == F.lit(PURCHASE)) & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count("*").alias("purchase_count"),
            M.round_money(M.money_sum()).alias("total_revenue"),
            M.round_money(M.money_mean()).alias("avg_price"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("brand").asc())
    )


def top_brands(clean: DataFrame, n: int = TOP_BRANDS) -> DataFrame:
    """The first ``n`` rows of :func:`brand_sales`; planned as a top-k."""
    return brand_sales(clean).limit(n)


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Events, active users and purchases by UTC hour of day, all dates pooled.

    Events without a time form a NULL-hour row; hours without events have
    no row.
    """
    return (
        clean.groupBy("event_hour")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
            M.purchases().alias("purchase_count"),
        )
        .orderBy("event_hour")
    )


def user_value(clean: DataFrame) -> DataFrame:
    """Purchase frequency, spend and mean order value per buyer.

    Purchases with a NULL brand count too.  There is no recency measure;
    see :func:`shoplake.operators.customers.rfm_scores` for one.
    """
    return (
        clean.filter(F.col("event_type") == F.lit(PURCHASE))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("frequency"),
            M.round_money(M.money_sum()).alias("monetary"),
            M.round_money(M.money_mean()).alias("avg_order_value"),
        )
    )


def tier_counts(frequency: str = "frequency", monetary: str = "monetary") -> list:
    f, m = F.col(frequency), F.col(monetary)
    high = (f >= HIGH_FREQUENCY) & (m >= HIGH_SPEND)
    return [
        F.count_if(high).alias("high_value"),
        F.count_if((f >= MID_FREQUENCY) & (f < HIGH_FREQUENCY)).alias("mid_value"),
        F.count_if(f == 1).alias("low_value"),
        F.count_if((f >= HIGH_FREQUENCY) & (m < HIGH_SPEND)).alias("unclassified"),
    ]


def value_tiers(clean: DataFrame) -> DataFrame:
    """One row: buyers in the high, mid and low value tiers, and the rest.

    The high tier compares the rounded spend with the threshold.  Buyers
    with many purchases but little spend fit no tier and are counted as
    ``unclassified``, so the four counts add up to the number of buyers.
    """
    return user_value(clean).agg(*tier_counts())


# Columns of the two one-row reports, in order.
FUNNEL_FIGURES = (
    "total_users", "view_users", "cart_users", "purchase_users", "view_pct", "cart_pct", "purchase_pct",
    "view_to_cart_pct", "cart_to_purchase_pct",
)
TIER_FIGURES = ("high_value", "mid_value", "low_value", "unclassified")

_PURCHASES = "event_type = 'purchase'"

USER_FUNNEL_SQL = CLEAN_EVENTS_CTE + """
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM clean_events
GROUP BY user_id
"""

FUNNEL_CONVERSION_SQL = CLEAN_EVENTS_CTE + f"""
, per_user AS (
    SELECT user_id,
           count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p
    FROM clean_events GROUP BY user_id
), stages AS (
    SELECT count(*) AS total_users,
           count(*) FILTER (WHERE v > 0) AS view_users,
           count(*) FILTER (WHERE c > 0) AS cart_users,
           count(*) FILTER (WHERE p > 0) AS purchase_users
    FROM per_user
)
SELECT total_users, view_users, cart_users, purchase_users,
       {S.count_pct("view_users", "total_users", 1)} AS view_pct,
       {S.count_pct("cart_users", "total_users", 1)} AS cart_pct,
       {S.count_pct("purchase_users", "total_users", 1)} AS purchase_pct,
       {S.count_pct("cart_users", "view_users", 2)} AS view_to_cart_pct,
       {S.count_pct("purchase_users", "cart_users", 2)} AS cart_to_purchase_pct
FROM stages
"""

BRAND_SALES_SQL = CLEAN_EVENTS_CTE + f"""
SELECT brand,
       count(*) AS purchase_count,
       {S.money_total("price")} AS total_revenue,
       {S.money_mean("price")} AS avg_price,
       count(DISTINCT user_id) AS buyer_count
FROM clean_events
WHERE {_PURCHASES} AND brand IS NOT NULL
GROUP BY brand
ORDER BY total_revenue DESC, brand
"""

TOP_BRANDS_SQL = BRAND_SALES_SQL + f"LIMIT {TOP_BRANDS}\n"

HOURLY_ACTIVITY_SQL = CLEAN_EVENTS_CTE + """
SELECT event_hour,
       count(*) AS event_count,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM clean_events
GROUP BY event_hour
ORDER BY event_hour
"""

USER_VALUE_SQL = CLEAN_EVENTS_CTE + f"""
SELECT user_id,
       count(*) AS frequency,
       {S.money_total("price")} AS monetary,
       {S.money_mean("price")} AS avg_order_value
FROM clean_events
WHERE {_PURCHASES}
GROUP BY user_id
"""

VALUE_TIERS_SQL = CLEAN_EVENTS_CTE + f"""
, buyers AS (
    SELECT user_id, count(*) AS frequency, {S.money_total("price")} AS monetary
    FROM clean_events WHERE {_PURCHASES} GROUP BY user_id
)
SELECT count(*) FILTER (WHERE frequency >= 5 AND monetary >= 500) AS high_value,
       count(*) FILTER (WHERE frequency BETWEEN 2 AND 4) AS mid_value,
       count(*) FILTER (WHERE frequency = 1) AS low_value,
       count(*) FILTER (WHERE frequency >= 5 AND monetary < 500) AS unclassified
FROM buyers
"""
