"""Summary layer: user-day, product-day and month aggregates of clean events.

Each summary is one grouped aggregation; Spark runs it as a partial
aggregation on the map side, a shuffle on the grouping keys and a final
merge.  Distinct counts are exact and never built by adding up finer
grains, because distinct users are not additive across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE


def user_daily(clean: DataFrame) -> DataFrame:
    """Activity and spend per user and day; idle days have no row.

    NULL dates (events without a time) form their own group.
    """
    return clean.groupBy("user_id", "event_date").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("product_id").alias("distinct_products"),
        M.purchases().alias("purchase_count"),
        M.carts().alias("cart_count"),
        M.views().alias("view_count"),
        M.round_money(M.spend()).alias("daily_spend"),
    )


def product_daily(clean: DataFrame) -> DataFrame:
    """Traffic, revenue and mean price per product, day, brand and category code.

    A product whose brand or category varies within a day gets one row per
    variant.  The mean price covers every event type, not only purchases.
    """
    return clean.groupBy("product_id", "event_date", "brand", "category_code").agg(
        M.views().alias("view_count"),
        M.carts().alias("cart_count"),
        M.purchases().alias("purchase_count"),
        M.round_money(M.spend()).alias("revenue"),
        M.round_money(M.money_mean()).alias("avg_price"),
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Monthly totals, ascending by year and month.

    ``view_to_purchase_rate`` is purchases per hundred views, counting
    events, and NULL for a month without views.
    """
    return (
        clean.groupBy("event_year", "event_month")
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("product_id").alias("active_products"),
            M.purchases().alias("total_purchases"),
            M.round_money(M.spend()).alias("total_revenue"),
            M.views().alias("_views"),
        )
        .withColumn("view_to_purchase_rate", M.count_pct("total_purchases", "_views", 4))
        .drop("_views")
        .orderBy("event_year", "event_month")
    )


USER_DAILY_SQL = CLEAN_EVENTS_CTE + f"""
SELECT user_id, event_date,
       count(*) AS total_events,
       count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS daily_spend
FROM clean_events
GROUP BY user_id, event_date
"""

PRODUCT_DAILY_SQL = CLEAN_EVENTS_CTE + f"""
SELECT product_id, event_date, brand, category_code,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS revenue,
       {S.money_mean("price")} AS avg_price
FROM clean_events
GROUP BY product_id, event_date, brand, category_code
"""

MONTHLY_SUMMARY_SQL = CLEAN_EVENTS_CTE + f"""
SELECT event_year, event_month,
       count(*) AS total_events,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT product_id) AS active_products,
       count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS total_revenue,
       {S.count_pct("count(*) FILTER (WHERE event_type = 'purchase')",
                    "count(*) FILTER (WHERE event_type = 'view')", 4)} AS view_to_purchase_rate
FROM clean_events
GROUP BY event_year, event_month
ORDER BY event_year, event_month
"""
