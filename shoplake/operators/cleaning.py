"""Cleaning: from landed raw events to the clean detail table.

A raw row is kept when user, product and event type are present, the price
is a finite number above zero and the event type is exactly one of the four
known types.  Filtering happens before deduplication, so an invalid twin can
never displace a valid row.  Then one row survives per event key (user,
product, time, type; NULL times count as equal): the one with the smallest
price, then the smallest session, brand, category code and category id,
NULLs last, strings by code point.  Calendar keys (UTC) and purchase/cart
flags are added last.

Deduplication is ``row_number() == 1`` over the key.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each task first reduces
its own copies of a key to one row; a key with millions of copies does not
pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_date, utc_hour
from shoplake.operators.key_bits import key_bits, key_hash, split_by_bits
from shoplake.schema import (
    CART,
    CLEAN_COLUMNS,
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_TYPES,
    PURCHASE,
)

REQUIRED_COLUMNS = ("user_id", "product_id", "event_type")
# Order that picks the surviving row among copies of one event key.
SURVIVOR_ORDER = ("price", "user_session", "brand", "category_code", "category_id")


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def has_required(cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    return _all([F.col(c).isNotNull() for c in cols])


def valid_price() -> Column:
    """Price above zero and finite: NULL, NaN and +Infinity fail.

    NaN sorts above every number in Spark, so ``price < Infinity`` rules out
    both NaN and +Infinity while staying a simple range that reaches the
    Parquet reader.
    """
    p = F.col("price")
    return (p > F.lit(0.0)) & (p < F.lit(float("inf")))


def known_type(allowed: Sequence[str] = EVENT_TYPES) -> Column:
    return F.col("event_type").isin(*allowed)


def is_valid_row() -> Column:
    """The row filters of cleaning, as one predicate."""
    return has_required() & valid_price() & known_type()


def require_keys(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.filter(has_required(cols))


def positive_price(df: DataFrame) -> DataFrame:
    """Keep rows whose price is finite and above zero."""
    return df.filter(valid_price())


def known_event_types(df: DataFrame, allowed: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Keep rows whose event type is exactly one of ``allowed``."""
    return df.filter(known_type(allowed))


def survivor_order(cols: Sequence[str] = SURVIVOR_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def dedup_events(
    df: DataFrame, keys: Sequence[str] = EVENT_KEY, order: Sequence[str] = SURVIVOR_ORDER
) -> DataFrame:
    """Keep one row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*survivor_order(order))
    return (
        df.withColumn("_survivor_rank", F.row_number().over(w))
        .filter(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )


def calendar_columns(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add the UTC date, year, month, day of month and hour of ``ts``."""
    d = utc_date(ts)
    return df.withColumns(
        {
            "event_date": d,
            "event_year": F.year(d),
            "event_month": F.month(d),
            "event_day": F.dayofmonth(d),
            "event_hour": utc_hour(ts),
        }
    )


def event_flags(df: DataFrame) -> DataFrame:
    """Add ``is_purchase`` and ``is_cart`` as 0/1 integers, never NULL."""
    t = F.col("event_type")
    return df.withColumns(
        {
            "is_purchase": F.when(t == F.lit(PURCHASE), 1).otherwise(0).cast("int"),
            "is_cart": F.when(t == F.lit(CART), 1).otherwise(0).cast("int"),
        }
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Build the sixteen-column clean detail table from raw events.

    Extra raw columns (such as ``source_file``) are dropped.  Running the
    function on its own output's nine event columns changes nothing.
    """
    return valid_events(raw).transform(dedup_events).transform(_with_derived_columns)


def valid_events(raw: DataFrame) -> DataFrame:
    """The event columns of the rows that pass the filters of cleaning."""
    return (
        raw.select(*EVENT_COLUMNS)
        .transform(require_keys)
        .transform(positive_price)
        .transform(known_event_types)
    )


def _with_derived_columns(events: DataFrame) -> DataFrame:
    return events.transform(calendar_columns).transform(event_flags).select(*CLEAN_COLUMNS)


def dedup_stored_events(valid: DataFrame, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """The rows of :func:`dedup_events`, for a stored table with few copies.

    The table is read three times, first only for the hashes of its keys.  Rows
    whose hash occurs once have no copies and stay where they are; only the
    others are sorted and shuffled.
    """
    hashes = valid.groupBy(key_hash(EVENT_KEY).alias("hash")).agg(F.count("*").alias("n"))
    single, copied = split_by_bits(valid, EVENT_KEY, key_bits(hashes.filter("n > 1").select("hash")))
    return single.unionByName(dedup_events(copied, order=order))


def clean_stored_events(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_events`, for a stored table with few copies."""
    return valid_events(raw).transform(dedup_stored_events).transform(_with_derived_columns)


def clean_event_keys(raw: DataFrame) -> DataFrame:
    """The clean rows narrowed to the event key and the survivor's price,
    with calendar columns and flags.

    Many reports need no more than who did what to which product when, and
    at what price.  The survivor's price is the smallest price of its key,
    so the rows follow from a hash aggregation on the key: map-side partial
    aggregation collapses copies before the shuffle, and only the key and
    the price cross it, not the brand, category and session texts.
    """
    valid = raw.select(*EVENT_KEY, "price").filter(is_valid_row())
    return (
        valid.groupBy(*EVENT_KEY)
        .agg(F.min("price").alias("price"))
        .transform(calendar_columns)
        .transform(event_flags)
    )


def clean_event_sessions(raw: DataFrame, stored: bool = False) -> DataFrame:
    """The clean rows narrowed to the event key and the survivor's price and
    session, with calendar columns and flags.

    Price and session come first in the survivor order, so the other columns
    don't change them and need not cross the shuffle.  ``stored`` is for a stored
    table with few copies, see :func:`dedup_stored_events`.
    """
    first = SURVIVOR_ORDER[:2]
    return (
        raw.select(*EVENT_KEY, *first)
        .filter(is_valid_row())
        .transform(dedup_stored_events if stored else dedup_events, order=first)
        .transform(calendar_columns)
        .transform(event_flags)
    )


def clean_events_cte(source: str, name: str = "clean_events", head: bool = True) -> str:
    """DuckDB statement head defining ``name`` as the clean rows of the view
    ``source`` with the same rules; a reference for tests of every query
    built on the clean table.  With ``head=False`` the text continues an
    earlier WITH clause."""
    return f"""
{"WITH" if head else ","} {name}_valid AS (
    SELECT event_time, event_type, product_id, category_id, category_code,
           brand, price, user_id, user_session
    FROM {source}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
      AND price > 0 AND NOT isnan(price) AND NOT isinf(price)
      AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart')
),
{name}_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id, event_time, event_type
        ORDER BY price, user_session NULLS LAST, brand NULLS LAST,
                 category_code NULLS LAST, category_id NULLS LAST) AS survivor_rank
    FROM {name}_valid
),
{name} AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand,
           price, user_id, user_session,
           CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
           CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS event_year,
           CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS event_month,
           CAST(day(event_time AT TIME ZONE 'UTC') AS INTEGER) AS event_day,
           CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS event_hour,
           CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
           CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END AS is_cart
    FROM {name}_ranked
    WHERE survivor_rank = 1
)
"""


CLEAN_EVENTS_CTE = clean_events_cte("shop_events")

CLEAN_EVENTS_SQL = CLEAN_EVENTS_CTE + "SELECT * FROM clean_events"
