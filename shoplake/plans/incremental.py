"""Incremental maintenance of the month-partitioned clean table and the
monthly summary.

Reloads and merges rewrite only the month partitions they touch, through
Spark's dynamic partition overwrite; every other month keeps its files.
Each job is idempotent: running it again with the same input gives the same
table.  Rewritten months are first written to a staging folder, because a
table cannot be overwritten while it is being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning, summaries
from shoplake.operators.cleaning import clean_events_cte
from shoplake.operators.key_bits import rows_without_keys
from shoplake.schema import EVENT_COLUMNS, EVENT_KEY, MONTH_PARTITION
from shoplake.sources import storage
from shoplake.sources.feed import PARSED_FEED_CTE
from shoplake.sources.workspace import path_exists, table_complete

Month = tuple[int, int]


def _in_months(months: Iterable[Month]) -> F.Column:
    """Rows whose event time lies in one of the months, in UTC.  Time ranges,
    unlike calendar fields, reach the scan and skip files and row groups."""
    cond = F.lit(False)
    for y, m in months:
        start, end = (datetime(y + n // 12, n % 12 + 1, 1, tzinfo=timezone.utc) for n in (m - 1, m))
        cond = cond | ((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    return cond


def _clear_months(spark: SparkSession, table: str, months: Iterable[Month], schema: T.StructType) -> None:
    """Empty the given month partitions of ``table`` with Spark's static
    partition overwrite, writing no rows into them."""
    name = f"shoplake_reload_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (event_year, event_month) "
        f"LOCATION '{table}'"
    )
    data_fields = [f for f in schema.fields if f.name not in MONTH_PARTITION]
    spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(f"{name}_none")
    try:
        for y, m in months:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (event_year = {int(y)}, event_month = {int(m)}) "
                f"SELECT * FROM {name}_none"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_none")


def _replace_months(fresh: DataFrame, table: str, months: Iterable[Month], schema: T.StructType) -> None:
    """Make ``fresh`` the content of the listed months, which end empty where
    it has no rows.  The rows of each month are counted while it is written."""
    seen = Observation(f"months_{uuid.uuid4().hex}")
    counts = [F.count_if(storage.months_predicate([m])).alias(f"m{i}") for i, m in enumerate(months)]
    storage.replace_partitions(fresh.observe(seen, *counts), table, regroup=False)
    empty = [m for i, m in enumerate(months) if not seen.get[f"m{i}"]]
    if empty:
        _clear_months(fresh.sparkSession, table, empty, schema)


def reload_months(spark: SparkSession, raw: DataFrame, table: str, months: Iterable[Month]) -> None:
    """Rebuild the listed (year, month) partitions of the clean table from all
    raw rows whose UTC event time falls in them; a listed month without rows
    ends empty, and every other partition is left as it is."""
    months = sorted(set(months))
    if not months:
        return
    fresh = cleaning.clean_stored_events(raw.filter(_in_months(months)))
    _replace_months(fresh, table, months, storage.CLEAN_SCHEMA)


def merge_into_clean(spark: SparkSession, incoming_raw: DataFrame, table: str, staging: str) -> None:
    """Upsert raw rows into the clean table by event key: rows that pass
    cleaning replace the stored row with the same key (a corrected price
    wins), other keys keep their stored row.  Only months with incoming
    keys are rewritten; NULL times match NULL times.  ``staging`` is a folder
    for this merge alone: with it, a merge that was stopped can run again."""
    merge_clean_rows(spark, cleaning.clean_events(incoming_raw.select(*EVENT_COLUMNS)), table, staging)


def merge_clean_rows(spark: SparkSession, incoming: DataFrame, table: str, staging: str) -> None:
    """Like :func:`merge_into_clean`, for rows that are clean already."""
    if table_complete(spark, staging):
        # An earlier attempt of this merge stopped while it replaced months.
        storage.replace_partitions(storage.partitioned_scan(spark, staging), table, regroup=False)
        return
    incoming = incoming.persist()
    try:
        months = [tuple(r) for r in incoming.select(*MONTH_PARTITION).distinct().collect()]
        if not months:
            return
        rows = storage.regrouped(incoming, MONTH_PARTITION)
        if path_exists(spark, table):
            stored = storage.partitioned_scan(spark, table).filter(storage.months_predicate(months))
            untouched, others = rows_without_keys(stored, incoming.select(*EVENT_KEY), EVENT_KEY)
            # Stored rows lie together by month already.
            rows = storage.regrouped(incoming.unionByName(others), MONTH_PARTITION).unionByName(untouched)
        storage.partitioned_sink(rows, staging, regroup=False)
        storage.replace_partitions(storage.partitioned_scan(spark, staging), table, regroup=False)
    finally:
        incoming.unpersist()


def write_monthly_summary(clean: DataFrame, path: str) -> None:
    """Store the monthly summary partitioned by month, one row per partition,
    so months can later be refreshed one by one."""
    storage.partitioned_sink(summaries.monthly_summary(clean), path)


MONTHLY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("event_year", T.IntegerType()),
        T.StructField("event_month", T.IntegerType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("active_products", T.LongType()),
        T.StructField("total_purchases", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("view_to_purchase_rate", T.DoubleType()),
    ]
)


def read_monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly summary in its column order; empty if never written."""
    return storage.read_parquet_or_empty(spark, path, MONTHLY_SUMMARY_SCHEMA).select(
        *MONTHLY_SUMMARY_SCHEMA.fieldNames()
    )


def refresh_monthly_summary(spark: SparkSession, clean_table: str, summary: str, months: Iterable[Month]) -> None:
    """Recompute the stored monthly summary rows of the listed months from all
    clean rows of those months (never by adding finer figures, since
    distinct counts do not add up).  A listed month without clean rows loses
    its summary row; other months keep theirs."""
    months = sorted(set(months))
    if not months:
        return
    clean = storage.partitioned_scan(spark, clean_table).filter(storage.months_predicate(months))
    _replace_months(summaries.monthly_summary(clean), summary, months, MONTHLY_SUMMARY_SCHEMA)


# DuckDB references for tests: the landed rows of the feed, and the clean table
# of ``shop_events`` upserted with those of them that are clean.
LANDED_FEED_CTE = PARSED_FEED_CTE + """
, landed AS (
    SELECT v_time AS event_time, fv[2] AS event_type, v_product AS product_id, v_category AS category_id,
           fv[5] AS category_code, fv[6] AS brand, v_price AS price, v_user AS user_id, fv[9] AS user_session
    FROM parsed_feed WHERE reason IS NULL
)"""
MERGE_FEED_INTO_CLEAN_SQL = (
    LANDED_FEED_CTE
    + clean_events_cte("landed", "incoming", head=False)
    + clean_events_cte("shop_events", "existing", head=False)
    + """
SELECT * FROM incoming
UNION ALL
SELECT e.* FROM existing e
WHERE NOT EXISTS (
    SELECT 1 FROM incoming i
    WHERE i.user_id = e.user_id AND i.product_id = e.product_id
      AND i.event_time IS NOT DISTINCT FROM e.event_time AND i.event_type = e.event_type)
"""
)
