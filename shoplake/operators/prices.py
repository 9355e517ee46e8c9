"""Price reports: purchases far from a product's median price, sales by fixed
price band, weekly price index per category, and demand around price changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.percentiles import nearest_rank
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import PURCHASE

MIN_PURCHASES = 5
EFFECT_DAYS = 7
MAX_DEVIATION = Decimal("0.5")
# Price bands: label and lower bound, ascending; each band ends where the
# next begins, the last is open.
PRICE_BANDS = (("0-10", 0), ("10-50", 10), ("50-100", 50), ("100-500", 100), ("500-1000", 500), ("1000+", 1000))


def price_outliers(clean: DataFrame, min_purchases: int = MIN_PURCHASES) -> DataFrame:
    """Purchases whose price differs from the product's nearest-rank median
    purchase price by more than half of it, for products with at least
    ``min_purchases`` purchases.  Comparisons are exact decimals."""
    buys = clean.filter(F.col("event_type") == F.lit(PURCHASE))
    medians = nearest_rank(buys, ["product_id"], "price", {"median_price": 0.5}, "_n").filter(
        F.col("_n") >= min_purchases
    )
    joined = buys.select("user_id", "product_id", "event_time", "price").join(
        medians.select("product_id", "median_price"), "product_id"
    )
    p, m = M.money("price"), M.money("median_price")
    return joined.filter(F.abs(p - m) > m * F.lit(MAX_DEVIATION)).select(
        "user_id",
        "product_id",
        "event_time",
        "price",
        "median_price",
        M.money_pct(p - m, m, 2).alias("deviation_pct"),
    )


def price_band() -> F.Column:
    band = F.lit(None).cast("string")
    for label, low in PRICE_BANDS:
        band = F.when(F.col("price") >= F.lit(low), F.lit(label)).otherwise(band)
    return band


def price_band_sales(clean: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per price band with purchases."""
    return (
        clean.filter(F.col("event_type") == F.lit(PURCHASE))
        .groupBy(price_band().alias("price_band"))
        .agg(
            F.count("*").alias("purchase_count"),
            M.round_money(M.money_sum()).alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def category_price_index(clean: DataFrame) -> DataFrame:
    """Median purchase price per category code and week (Monday to Sunday), and
    as a percentage of the median in the code's first week with purchases."""
    buys = clean.filter(
        (F.col("event_type") == F.lit(PURCHASE)) & F.col("category_code").isNotNull() & F.col("event_date").isNotNull()
    ).withColumn("week_start", F.trunc("event_date", "week"))
    weekly = nearest_rank(buys, ["category_code", "week_start"], "price", {"median_price": 0.5}, "purchases")
    base = F.first("median_price").over(Window.partitionBy("category_code").orderBy("week_start"))
    return weekly.withColumn("price_index", F.col("median_price") / base * F.lit(100.0))


def price_change_effect(clean: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Views and purchases in the ``days`` days before and from each price change.

    A product's price of a day is the median over all its events of that day; a
    change is a day whose price differs from that of the product's last day with
    events.  Rows are first reduced to one per product and day."""
    key = ["product_id", "event_date"]
    timed = clean.filter(F.col("event_date").isNotNull())
    price = nearest_rank(timed, key, "price", {"new_price": 0.5}, "_rows")
    demand = timed.groupBy(*key).agg(M.views().alias("_views"), M.purchases().alias("_purchases"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("event_date"))
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(0, days - 1)

    def total(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")

    return (
        price.join(demand, key)
        .select(
            "product_id",
            F.col("event_date").alias("change_date"),
            F.lag("new_price").over(by_day).alias("old_price"),
            "new_price",
            total("_views", before).alias("views_before"),
            total("_purchases", before).alias("purchases_before"),
            total("_views", after).alias("views_after"),
            total("_purchases", after).alias("purchases_after"),
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )


def price_elasticity(clean: DataFrame) -> DataFrame:
    """How strongly purchases react to price, per category code.

    Each product's days are compared with its own means, so that dear and cheap
    products count alike: elasticity e says that a price one percent above the
    product's mean goes with e percent more purchases than usual.  A day's price
    is the lower median of its rows.  Products whose price never changes or that
    nobody buys say nothing and are left out."""
    days = (
        clean.filter(F.col("category_code").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("product_id", "category_code", "event_date")
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("price"), M.purchases().alias("sold"))
    )
    product = Window.partitionBy("category_code", "product_id")  # a row per day at most
    usual = days.withColumns({
        "move": F.col("price") / F.avg("price").over(product) - 1, "usual": F.avg("sold").over(product),
        "changes": F.min("price").over(product) < F.max("price").over(product),
    }).filter("changes and usual > 0")
    per_product = usual.groupBy("category_code", "product_id").agg(
        F.count("*").alias("days"), F.sum(F.col("move") * (F.col("sold") - F.col("usual"))).alias("together"),
        F.sum(F.col("usual") * F.col("move") ** 2).alias("alone"),
    )
    return per_product.groupBy("category_code").agg(
        F.count("*").alias("products"), F.sum("days").alias("observations"),
        (F.round(F.sum("together") / F.sum("alone"), 4) + F.lit(0.0)).alias("elasticity"),
    )


# DuckDB references for tests, over a ``shop_events`` view.
CATEGORY_PRICE_INDEX_SQL = CLEAN_EVENTS_CTE + """
, weekly AS (
    SELECT category_code, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
           count(*) AS purchases, quantile_disc(price, 0.5) AS median_price
    FROM clean_events
    WHERE event_type = 'purchase' AND category_code IS NOT NULL AND event_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, median_price / first_value(median_price) OVER (PARTITION BY category_code ORDER BY week_start) * 100
          AS price_index
FROM weekly
"""

PRICE_CHANGE_EFFECT_SQL = CLEAN_EVENTS_CTE + """
, daily AS (
    SELECT product_id, event_date, quantile_disc(price, 0.5) AS price
    FROM clean_events WHERE event_date IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_date) AS old_price FROM daily
    QUALIFY old_price <> price
)
SELECT c.product_id, c.event_date AS change_date, any_value(c.old_price) AS old_price, any_value(c.price) AS new_price,
       count(*) FILTER (WHERE e.event_date < c.event_date AND e.event_type = 'view') AS views_before,
       count(*) FILTER (WHERE e.event_date < c.event_date AND e.event_type = 'purchase') AS purchases_before,
       count(*) FILTER (WHERE e.event_date >= c.event_date AND e.event_type = 'view') AS views_after,
       count(*) FILTER (WHERE e.event_date >= c.event_date AND e.event_type = 'purchase') AS purchases_after
FROM changes c JOIN clean_events e
  ON e.product_id = c.product_id AND e.event_date BETWEEN c.event_date - 7 AND c.event_date + 6
GROUP BY c.product_id, c.event_date
"""

PRICE_OUTLIERS_SQL = CLEAN_EVENTS_CTE + """
, buys AS (SELECT * FROM clean_events WHERE event_type = 'purchase'),
medians AS (
    SELECT product_id, quantile_disc(price, 0.5) AS median_price FROM buys
    GROUP BY product_id HAVING count(*) >= 5
)
SELECT b.user_id, b.product_id, b.event_time, b.price, m.median_price,
       CAST(round((CAST(b.price AS DECIMAL(30, 9)) - CAST(m.median_price AS DECIMAL(30, 9))) * 100
                  / CAST(m.median_price AS DECIMAL(30, 9)), 2) AS DOUBLE) AS deviation_pct
FROM buys b JOIN medians m USING (product_id)
WHERE abs(CAST(b.price AS DECIMAL(30, 9)) - CAST(m.median_price AS DECIMAL(30, 9)))
      > CAST(m.median_price AS DECIMAL(30, 9)) * 0.5
"""

PRICE_BAND_SALES_SQL = CLEAN_EVENTS_CTE + f"""
SELECT CASE WHEN price < 10 THEN '0-10' WHEN price < 50 THEN '10-50' WHEN price < 100 THEN '50-100'
            WHEN price < 500 THEN '100-500' WHEN price < 1000 THEN '500-1000' ELSE '1000+' END AS price_band,
       count(*) AS purchase_count, {S.money_total("price")} AS revenue, count(DISTINCT user_id) AS buyers
FROM clean_events WHERE event_type = 'purchase' GROUP BY 1
"""

PRICE_ELASTICITY_SQL = CLEAN_EVENTS_CTE + """
, days AS (
    SELECT product_id, category_code, event_date, quantile_disc(price, 0.5) AS p,
           count(*) FILTER (WHERE event_type = 'purchase') AS d
    FROM clean_events WHERE category_code IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
), means AS (
    SELECT product_id, category_code, avg(p) AS p0, avg(d) AS d0 FROM days GROUP BY ALL
    HAVING min(p) < max(p) AND max(d) > 0
)
SELECT category_code, count(DISTINCT product_id) AS products, count(*) AS observations,
       round(sum((p / p0 - 1) * (d - d0)) / sum(d0 * (p / p0 - 1) ** 2), 4) AS elasticity
FROM days JOIN means USING (product_id, category_code) GROUP BY category_code
"""
