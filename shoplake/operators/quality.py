"""Data-quality profiles of raw events and of what cleaning removes.

Each profile is a single aggregation, so the table is scanned once however
many columns or reasons are reported.  Counts of duplicates come from
grouping by the event key with map-side partial aggregation, never from
collecting a key's copies in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.calendar import utc_date, utc_month_start
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE, is_valid_row, known_type, valid_price
from shoplake.schema import EVENT_KEY


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ordinal, name, SQL type name and row count.

    The schema comes from the DataFrame itself; the row count is one
    aggregate, repeated on every row.  An empty table gives row_count 0.
    """
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count("*").alias("_rows")).select(F.inline(F.array(*entries)))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share (1 decimal) of every column, in one scan.

    NaN, infinities and empty strings are values, not NULLs.  The share is
    NULL for an empty table.
    """
    cols = df.columns
    counts = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(df[c].isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return counts.select("_rows", F.inline(F.array(*entries))).select(
        "column_name",
        "null_count",
        M.count_pct("null_count", "_rows", 1).alias("null_pct"),
    )


def rejection_reason() -> Column:
    """The first row-level reason cleaning drops a raw row, NULL if it passes."""
    return (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("product_id").isNull(), "null_product_id")
        .when(F.col("event_type").isNull(), "null_event_type")
        .when(~F.coalesce(valid_price(), F.lit(False)), "bad_price")
        .when(~known_type(), "unknown_event_type")
    )


def _key_groups(raw: DataFrame) -> DataFrame:
    """Rows per (reason, event key); the key is kept only for valid rows.

    Invalid rows of one reason collapse into one group, valid rows into one
    group per event key, so the number of clean rows is the number of valid
    groups and every further row of a valid group is a dropped duplicate.
    """
    reason = rejection_reason()
    keyed = raw.select(
        reason.alias("reason"),
        *[F.when(reason.isNull(), F.col(k)).alias(k) for k in EVENT_KEY],
    )
    return keyed.groupBy("reason", *EVENT_KEY).agg(F.count("*").alias("rows"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: raw rows, rows cleaning keeps, and rows it removes.

    Invalid rows and dropped duplicates form one removed figure.  An empty
    input gives one row of zeros.
    """
    groups = _key_groups(raw)
    return groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
    ).withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def rejected_row_reasons(raw: DataFrame) -> DataFrame:
    """Rows removed by cleaning, counted by the first reason that applies.

    Reasons are checked in order: NULL user, NULL product, NULL event type,
    bad price (NULL, not above zero, NaN or infinite), unknown event type,
    and finally ``duplicate`` for a valid row that is not its key's
    survivor.  The counts add up to the audit's removed rows.
    """
    groups = _key_groups(raw)
    valid = F.col("reason").isNull()
    return (
        groups.select(
            F.when(valid, F.lit("duplicate")).otherwise(F.col("reason")).alias("reason"),
            F.when(valid, F.col("rows") - 1).otherwise(F.col("rows")).alias("removed"),
        )
        .groupBy("reason")
        .agg(F.sum("removed").cast("long").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Event keys held by two or more valid rows, and whether the copies differ.

    Only rows that pass cleaning's filters count.  ``conflicting`` is true
    when the copies differ in price, session, brand, category code or
    category id, NULL equal to NULL.

    Distinct counts copy every row once per count, so single rows are left out
    first, by the number of rows of each key.
    """
    payload = F.struct("price", "user_session", "brand", "category_code", "category_id")
    valid = raw.filter(is_valid_row())
    repeated = valid.groupBy(*EVENT_KEY).agg(F.count("*").alias("_rows")).filter(F.col("_rows") >= 2)
    repeated = repeated.select(*[F.col(k).alias(f"_k_{k}") for k in EVENT_KEY])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in EVENT_KEY])
    return (
        valid.join(repeated, same_key, "left_semi")
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("price").alias("distinct_prices"),
            F.count_distinct("user_session").alias("distinct_sessions"),
            (F.count_distinct(payload) > 1).alias("conflicting"),
        )
    )


FILE_MONTH_PATTERN = r"^shop-(\d{4})-(0[1-9]|1[0-2])\.csv$"


def late_file_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered in a later month's file than the month they happened in.

    The delivery month comes from a file name ``shop-YYYY-MM.csv``; a row is
    late when its UTC event month is earlier.  Counted per file and event
    date; repeated rows count each time.
    """
    file_month = F.make_date(
        F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1).cast("int"),
        F.regexp_extract("source_file", FILE_MONTH_PATTERN, 2).cast("int"),
        F.lit(1),
    )
    late = (
        raw.filter(F.col("source_file").rlike(FILE_MONTH_PATTERN))
        .filter(utc_month_start("event_time") < file_month)
    )
    return late.groupBy("source_file", utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("late_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


RAW_COLUMNS_WITH_FILE = (
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session", "source_file",
)

TABLE_PROFILE_SQL = """
SELECT ordinal, column_name, data_type, (SELECT count(*) FROM shop_events) AS row_count
FROM (VALUES (1, 'event_time', 'timestamp'), (2, 'event_type', 'string'),
             (3, 'product_id', 'bigint'), (4, 'category_id', 'bigint'),
             (5, 'category_code', 'string'), (6, 'brand', 'string'),
             (7, 'price', 'double'), (8, 'user_id', 'bigint'),
             (9, 'user_session', 'string'), (10, 'source_file', 'string'))
     AS t(ordinal, column_name, data_type)
"""

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{S.count_pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', 1)} AS null_pct "
    f"FROM shop_events"
    for c in RAW_COLUMNS_WITH_FILE
)

CLEANING_AUDIT_SQL = CLEAN_EVENTS_CTE + """
SELECT (SELECT count(*) FROM shop_events) AS raw_rows,
       (SELECT count(*) FROM clean_events) AS clean_rows,
       (SELECT count(*) FROM shop_events) - (SELECT count(*) FROM clean_events) AS removed_rows
"""

REJECTED_ROW_REASONS_SQL = """
WITH classified AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN product_id IS NULL THEN 'null_product_id'
        WHEN event_type IS NULL THEN 'null_event_type'
        WHEN price IS NULL OR price <= 0 OR isnan(price) OR isinf(price) THEN 'bad_price'
        WHEN event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart') THEN 'unknown_event_type'
    END AS reason
    FROM shop_events
), ranked AS (
    SELECT reason, CASE WHEN reason IS NULL THEN row_number() OVER (
        PARTITION BY reason, user_id, product_id, event_time, event_type) END AS rn
    FROM classified
)
SELECT coalesce(reason, 'duplicate') AS reason, count(*) AS row_count
FROM ranked WHERE reason IS NOT NULL OR rn > 1
GROUP BY 1
"""

DUPLICATE_CONFLICTS_SQL = """
SELECT user_id, product_id, event_time, event_type,
       count(*) AS row_count,
       count(DISTINCT price) AS distinct_prices,
       count(DISTINCT user_session) AS distinct_sessions,
       count(DISTINCT struct_pack(price, user_session, brand, category_code, category_id)) > 1
           AS conflicting
FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
  AND price > 0 AND NOT isnan(price) AND NOT isinf(price)
  AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart')
GROUP BY user_id, product_id, event_time, event_type
HAVING count(*) >= 2
"""

LATE_FILE_ROWS_SQL = r"""
SELECT source_file, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS late_rows, count(DISTINCT user_id) AS distinct_users
FROM shop_events
WHERE regexp_matches(source_file, '^shop-(\d{4})-(\d{2})\.csv$')
  AND date_trunc('month', event_time AT TIME ZONE 'UTC')
      < make_date(CAST(regexp_extract(source_file, '^shop-(\d{4})-(\d{2})\.csv$', 1) AS INTEGER),
                  CAST(regexp_extract(source_file, '^shop-(\d{4})-(\d{2})\.csv$', 2) AS INTEGER), 1)
GROUP BY 1, 2
"""
