"""Slowly changing product dimensions: validity intervals of constant price
and of constant brand and category.

Runs of equal values are found with skew-safe previous-row and latest-start
operators (see :mod:`shoplake.operators.sequence`), so a best-selling
product's rows are spread over its active hours instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.operators.key_bits import key_bits, key_hash, split_by_bits
from shoplake.operators.sequence import (
    hour_bucket,
    order_key,
    with_latest_flagged,
    with_next_start,
    with_previous,
)

ATTRIBUTES = ("brand", "category_code", "category_id")


def _runs(timed: DataFrame, order_cols: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Tag each row with ``_run``: the order columns of the first row of its
    maximal run of equal ``values`` (NULL equal to NULL) within a product."""
    order = order_key(*order_cols)
    prev = with_previous(timed, ["product_id"], order, hour_bucket(), list(values), "_prev")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_prev.{v}").eqNullSafe(F.col(v))
    starts = F.col("_prev").isNull() | ~same
    return with_latest_flagged(prev, ["product_id"], order, hour_bucket(), starts, list(order_cols), "_run")


def _close(intervals: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
    return with_next_start(
        intervals, ["product_id"], order_key(*order_cols), hour_bucket("valid_from"), "valid_from", "valid_to"
    )


def product_price_history(clean: DataFrame) -> DataFrame:
    """Per product, intervals of constant price in time order (then price):
    valid_from, price, valid_to (the next interval's start, NULL for the
    last) and the rows observed in the interval."""
    timed = clean.filter(F.col("event_time").isNotNull()).select("product_id", "event_time", "price")
    runs = _runs(timed, ("event_time", "price"), ("price",))
    intervals = runs.groupBy(
        "product_id", F.col("_run.event_time").alias("valid_from"), F.col("_run.price").alias("price")
    ).agg(F.count("*").alias("observations"))
    return _close(intervals, ("valid_from", "price")).select(
        "product_id", "valid_from", "price", "valid_to", "observations"
    )


def product_attribute_history(clean: DataFrame) -> DataFrame:
    """Per product, versions of constant (brand, category code, category id):
    valid_from, the attributes, valid_to and whether it is current.

    Most products never change: their only version starts with their first row.
    Only the rows of the others are put in order."""
    # The same filter as for ordered rows, so that Spark cleans the events once for all.
    timed = clean.filter(F.col("event_time").isNotNull() & hour_bucket().isNotNull()).select("product_id", "event_time", *ATTRIBUTES)
    changing = timed.select("product_id", *ATTRIBUTES).distinct().groupBy("product_id").count().filter("count > 1")
    steady, others = split_by_bits(timed, ["product_id"], key_bits(changing.select(key_hash(["product_id"]))))
    only = steady.groupBy("product_id", *ATTRIBUTES).agg(F.min("event_time").alias("valid_from"))
    order_cols = ("event_time", *ATTRIBUTES)
    runs = _runs(others, order_cols, ATTRIBUTES)
    versions = runs.select(
        "product_id",
        F.col("_run.event_time").alias("valid_from"),
        *[F.col(f"_run.{a}").alias(a) for a in ATTRIBUTES],
    ).distinct()
    closed = _close(versions, ("valid_from", *ATTRIBUTES))
    return closed.unionByName(only.withColumn("valid_to", F.lit(None).cast("timestamp"))).select(
        "product_id",
        "valid_from",
        *ATTRIBUTES,
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# DuckDB references for tests, over a ``shop_events`` view.
PRODUCT_PRICE_HISTORY_SQL = CLEAN_EVENTS_CTE + """
, ordered AS (
    SELECT product_id, event_time, price,
           lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev_price
    FROM clean_events WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN prev_price IS NULL OR prev_price <> price THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id ORDER BY event_time, price
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
    FROM ordered
), runs AS (
    SELECT product_id, run_no, min(event_time) AS valid_from, any_value(price) AS price,
           count(*) AS observations
    FROM numbered GROUP BY product_id, run_no
)
SELECT product_id, valid_from, price,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY run_no) AS valid_to, observations
FROM runs
"""

PRODUCT_ATTRIBUTE_HISTORY_SQL = CLEAN_EVENTS_CTE + """
, ordered AS (
    SELECT product_id, event_time, brand, category_code, category_id,
           row_number() OVER w AS rn,
           lag(brand) OVER w AS pb, lag(category_code) OVER w AS pc, lag(category_id) OVER w AS pi
    FROM clean_events WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY event_time, brand NULLS LAST,
                 category_code NULLS LAST, category_id NULLS LAST)
), numbered AS (
    SELECT *, sum(CASE WHEN rn = 1 OR pb IS DISTINCT FROM brand OR pc IS DISTINCT FROM category_code
                            OR pi IS DISTINCT FROM category_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id ORDER BY rn) AS version_no
    FROM ordered
), versions AS (
    SELECT product_id, version_no, min(event_time) AS valid_from, any_value(brand) AS brand,
           any_value(category_code) AS category_code, any_value(category_id) AS category_id
    FROM numbered GROUP BY product_id, version_no
)
SELECT product_id, valid_from, brand, category_code, category_id,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version_no) IS NULL AS is_current
FROM versions
"""
