"""Category reports: hierarchy rollup, category dimension, best sellers per
category and purchase-price percentiles per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.percentiles import nearest_rank
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import PURCHASE

TOP_PRODUCTS = 5
# Exact percentiles reported per category code.
PRICE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Approximate quantiles, and the sketch accuracy: rank error at most
# 1 / accuracy of the group size.
APPROX_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
APPROX_ACCURACY = 10_000


def level1(code: str = "category_code") -> F.Column:
    """Text before the first '.'."""
    return F.substring_index(F.col(code), ".", 1)


def level2(code: str = "category_code") -> F.Column:
    """The first two '.'-separated segments (the whole code if shorter)."""
    return F.substring_index(F.col(code), ".", 2)


def _coded_purchases(clean: DataFrame) -> DataFrame:
    return clean.filter((F.col("event_type") == F.lit(PURCHASE)) & F.col("category_code").isNotNull())


def category_rollup(clean: DataFrame) -> DataFrame:
    """Purchases and revenue rolled up: grand total (level 0), top level (1),
    two levels (2) and full code (3)."""
    rows = _coded_purchases(clean).select(
        level1().alias("level1"), level2().alias("level2"), "category_code", "price"
    )
    gid = F.grouping_id("level1", "level2", "category_code")
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return rows.rollup("level1", "level2", "category_code").agg(
        level.cast("int").alias("grouping_level"),
        F.count("*").alias("purchase_count"),
        M.round_money(M.money_sum()).alias("revenue"),
    ).select("grouping_level", "level1", "level2", "category_code", "purchase_count", "revenue")


def category_dimension(clean: DataFrame) -> DataFrame:
    """One row per category id: its most frequent code (ties: smallest),
    the number of codes seen, hierarchy levels and depth of that code,
    distinct products and rows."""
    rows = clean.filter(F.col("category_id").isNotNull())
    stats = rows.groupBy("category_id").agg(
        F.count_distinct("product_id").alias("product_count"), F.count("*").alias("row_count")
    )
    codes = (
        rows.filter(F.col("category_code").isNotNull())
        .groupBy("category_id", "category_code")
        .agg(F.count("*").alias("_n"))
    )
    best = Window.partitionBy("category_id").orderBy(F.col("_n").desc(), F.col("category_code").asc())
    chosen = (
        codes.withColumns({"_rank": F.row_number().over(best), "code_variants": F.count("*").over(
            Window.partitionBy("category_id"))})
        .filter(F.col("_rank") == 1)
        .select("category_id", "category_code", "code_variants")
    )
    code = F.col("category_code")
    return stats.join(chosen, "category_id", "left").select(
        "category_id",
        "category_code",
        F.coalesce(F.col("code_variants"), F.lit(0)).cast("long").alias("code_variants"),
        level1().alias("level1"),
        level2().alias("level2"),
        F.when(code.isNotNull(), F.size(F.split(code, r"\.", -1))).cast("int").alias("depth"),
        "product_count",
        "row_count",
    )


def top_products_per_category(clean: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest exact revenue in each category
    code (ties by product id).  The rank filter lets Spark keep only the top
    rows of each category in every task before the shuffle."""
    per = _coded_purchases(clean).groupBy("category_code", "product_id").agg(
        F.count("*").alias("purchase_count"), M.money_sum().alias("_revenue")
    )
    order = Window.partitionBy("category_code").orderBy(F.col("_revenue").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select("category_code", "rank", "product_id", "purchase_count",
                M.round_money(F.col("_revenue")).alias("revenue"))
    )


def price_percentiles_by_category(clean: DataFrame) -> DataFrame:
    """Exact nearest-rank purchase-price percentiles, minimum and maximum per
    category code."""
    rows = _coded_purchases(clean)
    quantiles = {**PRICE_PERCENTILES, "max_price": 1.0}
    pct = nearest_rank(rows, ["category_code"], "price", quantiles, "purchases")
    lowest = rows.groupBy("category_code").agg(F.min("price").alias("min_price"))
    return pct.join(lowest, "category_code").select(
        "category_code", "purchases", "min_price", *PRICE_PERCENTILES, "max_price"
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate purchase-price quantiles per category code from a
    mergeable quantile sketch; every returned price occurs in the group and
    its rank is within ``1 / accuracy`` of the group size of the target."""
    qs = list(APPROX_QUANTILES.values())
    return (
        _coded_purchases(clean)
        .groupBy("category_code")
        .agg(F.count("*").alias("purchases"), F.percentile_approx("price", qs, accuracy).alias("_q"))
        .select("category_code", "purchases",
                *[F.col("_q")[i].alias(name) for i, name in enumerate(APPROX_QUANTILES)])
    )


# DuckDB references for tests, over a ``shop_events`` view.
CATEGORY_ROLLUP_SQL = CLEAN_EVENTS_CTE + f"""
SELECT CAST(3 - grouping(split_part(category_code, '.', 1))
              - grouping(array_to_string(string_split(category_code, '.')[1:2], '.'))
              - grouping(category_code) AS INTEGER) AS grouping_level,
       split_part(category_code, '.', 1) AS level1,
       array_to_string(string_split(category_code, '.')[1:2], '.') AS level2,
       category_code, count(*) AS purchase_count, {S.money_total("price")} AS revenue
FROM clean_events WHERE event_type = 'purchase' AND category_code IS NOT NULL
GROUP BY ROLLUP (split_part(category_code, '.', 1),
                 array_to_string(string_split(category_code, '.')[1:2], '.'), category_code)
"""

CATEGORY_DIMENSION_SQL = CLEAN_EVENTS_CTE + """
, stats AS (
    SELECT category_id, count(DISTINCT product_id) AS product_count, count(*) AS row_count
    FROM clean_events WHERE category_id IS NOT NULL GROUP BY category_id
), codes AS (
    SELECT category_id, category_code, count(*) AS n,
           row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) AS rk,
           count(*) OVER (PARTITION BY category_id) AS code_variants
    FROM clean_events WHERE category_id IS NOT NULL AND category_code IS NOT NULL
    GROUP BY category_id, category_code
)
SELECT s.category_id, c.category_code, coalesce(c.code_variants, 0) AS code_variants,
       split_part(c.category_code, '.', 1) AS level1,
       array_to_string(string_split(c.category_code, '.')[1:2], '.') AS level2,
       CAST(len(string_split(c.category_code, '.')) AS INTEGER) AS depth,
       s.product_count, s.row_count
FROM stats s LEFT JOIN (SELECT * FROM codes WHERE rk = 1) c USING (category_id)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = CLEAN_EVENTS_CTE + f"""
, per AS (
    SELECT category_code, product_id, count(*) AS purchase_count,
           sum(CAST(price AS DECIMAL(30, 9))) AS r
    FROM clean_events WHERE event_type = 'purchase' AND category_code IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_code ORDER BY r DESC, product_id) AS INTEGER)
              AS rank
    FROM per
)
SELECT category_code, rank, product_id, purchase_count, CAST(round(r, 2) AS DOUBLE) AS revenue
FROM ranked WHERE rank <= {TOP_PRODUCTS}
"""

PRICE_PERCENTILES_BY_CATEGORY_SQL = CLEAN_EVENTS_CTE + """
SELECT category_code, count(*) AS purchases, min(price) AS min_price,
       quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50,
       quantile_disc(price, 0.75) AS p75, quantile_disc(price, 0.95) AS p95, max(price) AS max_price
FROM clean_events WHERE event_type = 'purchase' AND category_code IS NOT NULL
GROUP BY category_code
"""
