"""Maintaining the month-partitioned clean table from the arrival stream.

Each micro-batch is cleaned on its own (filters, then one survivor per
event key), then merged with the stored rows of the months it touches: the
union is deduplicated again with the same survivor rule and those months
are replaced.  Because the survivor is a minimum, merging is idempotent and
order-free: a replayed batch, a late row or a different batching gives the
same table, and a better survivor arriving later replaces the stored one.
Only the touched months are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as S
from shoplake.operators import cleaning, summaries
from shoplake.schema import EVENT_COLUMNS, MONTH_PARTITION
from shoplake.sources import storage
from shoplake.sources.workspace import path_exists, table_complete
from shoplake.streaming.source import run_until_caught_up


def merge_into_clean(
    spark: SparkSession, incoming_raw: DataFrame, table: str, staging: str
) -> None:
    """Merge raw event rows into the clean table at ``table``.

    ``staging`` is a folder for this merge alone; the merged months are
    written there first because a table cannot be overwritten while it is
    being read.
    """
    if table_complete(spark, staging):
        # An earlier attempt stopped while it replaced months: the staged rows
        # are whole, the table may not be.
        storage.replace_partitions(storage.partitioned_scan(spark, staging), table)
        return
    incoming = cleaning.clean_events(incoming_raw).persist()
    try:
        months = [tuple(r) for r in incoming.select(*MONTH_PARTITION).distinct().collect()]
        if not months:
            return
        rows = incoming.select(*EVENT_COLUMNS)
        if path_exists(spark, table):
            stored = storage.partitioned_scan(spark, table).filter(storage.months_predicate(months))
            rows = rows.unionByName(stored.select(*EVENT_COLUMNS))
        storage.partitioned_sink(cleaning.clean_events(rows), staging)
        storage.replace_partitions(storage.partitioned_scan(spark, staging), table)
    finally:
        incoming.unpersist()


def maintain_clean_table(
    stream: DataFrame, table: str, checkpoint: str, staging_root: str, product_days: str | None = None
) -> None:
    """Run the stream until caught up, merging every micro-batch into ``table``.

    ``product_days`` names a table of sales per product and day to keep up to
    date with it.  An event never changes its month, so the months that a batch
    merged are recomputed from its staged rows, and again if it is replayed."""
    spark = stream.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        staging = f"{staging_root}/batch={batch_id}"
        merge_into_clean(spark, batch.select(*EVENT_COLUMNS), table, staging)
        if product_days and table_complete(spark, staging):
            daily = summaries.product_daily(storage.partitioned_scan(spark, staging))
            months = {"event_year": F.year("event_date"), "event_month": F.month("event_date")}
            storage.replace_partitions(daily.withColumns(months), product_days)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


# DuckDB references for tests, over an ``event_arrivals`` view: the stream's
# final clean table equals cleaning the whole arrival table, and the figures
# derived from it equal the batch reports over that table.
ARRIVALS_CLEAN_CTE = cleaning.clean_events_cte("event_arrivals")

STREAM_CLEAN_EVENTS_SQL = ARRIVALS_CLEAN_CTE + "SELECT * FROM clean_events"

STREAM_PRODUCT_DAILY_SQL = ARRIVALS_CLEAN_CTE + f"""
SELECT product_id, event_date, brand, category_code,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS revenue,
       {S.money_mean("price")} AS avg_price
FROM clean_events GROUP BY product_id, event_date, brand, category_code
"""

STREAM_BRAND_REVENUE_SQL = ARRIVALS_CLEAN_CTE + f"""
SELECT brand, count(*) AS purchase_count, {S.money_total("price")} AS total_revenue,
       {S.money_mean("price")} AS avg_price, count(DISTINCT user_id) AS buyer_count
FROM clean_events WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand
"""

STREAM_FUNNEL_COUNTS_SQL = ARRIVALS_CLEAN_CTE + f"""
, per_user AS (
    SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p
    FROM clean_events GROUP BY user_id
), stages AS (
    SELECT count(*) AS total_users, count(*) FILTER (WHERE v > 0) AS view_users,
           count(*) FILTER (WHERE c > 0) AS cart_users, count(*) FILTER (WHERE p > 0) AS purchase_users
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

STREAM_HOURLY_ACTIVITY_SQL = ARRIVALS_CLEAN_CTE + """
SELECT timezone('UTC', date_trunc('hour', event_time AT TIME ZONE 'UTC')) AS window_start,
       timezone('UTC', date_trunc('hour', event_time AT TIME ZONE 'UTC')) + INTERVAL 1 HOUR AS window_end,
       count(*) AS event_count, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_SESSION_WINDOWS_SQL = ARRIVALS_CLEAN_CTE + """
, ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, product_id, event_type) AS prev
    FROM clean_events WHERE event_time IS NOT NULL
), flagged AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time, product_id, event_type
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM flagged GROUP BY user_id, session_no
"""
