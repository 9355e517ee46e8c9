"""Jobs that change a stored warehouse and bring all its layers up to date: the
nightly load of new deliveries, and the removal of accounts.

Both rewrite only the raw files and months they touch.  A table that is computed
from its own stored rows is written to a staging folder first and then put in
place, so a job that was stopped anywhere can run again with the same input and
the same staging folder, and ends with the same tables.  Summaries are corrected
month by month; reports over the whole history are computed anew.  In the end
the stored tables are checked against each other; a difference raises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.functions.calendar import utc_date
from shoplake.operators import cleaning, customers, summaries
from shoplake.operators.key_bits import rows_with_keys, rows_without_keys
from shoplake.plans import incremental, layers
from shoplake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, EVENT_COLUMNS, EVENT_KEY, MONTH_PARTITION, RAW_SCHEMA
from shoplake.sources import feed, storage
from shoplake.sources.workspace import path_exists, table_complete

QUARANTINE = ("ods", "quarantine")
WAREHOUSE_TABLES = (
    layers.RAW_TABLE, layers.CLEAN_TABLE, *layers.SUMMARY_TABLES, *layers.REPORT_TABLES,
)
RAW_FILES = StructType([*RAW_SCHEMA.fields, StructField("source_file", StringType())])


def _staged(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` gives, computed once and kept in ``path`` for reruns."""
    if not table_complete(spark, path):
        storage.parquet_sink(make(), path)
    return storage.parquet_scan(spark, path)


def _totals(df: DataFrame, clean: bool = False) -> DataFrame:
    """One row: row_count, events and purchases; NULL what the table doesn't have."""

    def total(names: Sequence[str]) -> F.Column:
        found = [c for c in names if c in df.columns]
        return F.coalesce(F.sum(found[0]), F.lit(0)).cast("long") if found else F.lit(None).cast("long")

    rows = F.count("*")
    return df.agg(
        rows.alias("row_count"),
        (rows if clean else total(["total_events", "event_count"])).alias("events"),
        total(["is_purchase"] if clean else ["purchase_count", "total_purchases"]).alias("purchases"),
    )


def table_totals(spark: SparkSession, root: str, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """layer, table_name, row_count, events and purchases of stored tables."""
    parts = []
    for layer, name in tables:
        path = layers.table_location(root, layer, name)
        clean = (layer, name) == layers.CLEAN_TABLE
        df = storage.partitioned_scan(spark, path) if clean else storage.parquet_scan(spark, path)
        parts.append(_totals(df, clean).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _update_summaries(spark: SparkSession, root: str, months: Sequence[tuple], staging: str) -> None:
    """Replace the rows of ``months`` in the stored summaries by what the stored
    clean table gives; rows of other months stay as they are."""
    if not months:
        return
    clean = storage.partitioned_scan(spark, layers.table_location(root, *layers.CLEAN_TABLE))
    fresh = clean.filter(storage.months_predicate(months))
    for layer, name in layers.SUMMARY_TABLES:
        path = layers.table_location(root, layer, name)

        def corrected(path: str = path, name: str = name) -> DataFrame:
            stored = storage.parquet_scan(spark, path)
            month = {} if "event_month" in stored.columns else {
                "event_year": F.year("event_date"), "event_month": F.month("event_date")
            }
            kept = stored.withColumns(month).filter(~storage.months_predicate(months)).select(*stored.columns)
            return kept.unionByName(layers.SUMMARY_BUILDERS[name](fresh))

        storage.parquet_sink(_staged(spark, f"{staging}/{name}", corrected), path)


def _update_reports(spark: SparkSession, root: str) -> None:
    """Compute the reports and figures from the stored clean table, and check all tables."""
    clean = storage.partitioned_scan(spark, layers.table_location(root, *layers.CLEAN_TABLE))
    builders = layers.REPORT_BUILDERS | layers.FIGURE_BUILDERS
    for layer, name in layers.REPORT_TABLES + layers.FIGURE_TABLES:
        storage.parquet_sink(builders[name](clean), layers.table_location(root, layer, name))
    layers.store_figures(spark, root)
    layers.check_layers(spark, root)


def _months_of(spark: SparkSession, staged_clean: str) -> list[tuple]:
    if not path_exists(spark, staged_clean):
        return []
    rows = storage.partitioned_scan(spark, staged_clean).select(*MONTH_PARTITION).distinct()
    return [tuple(r) for r in rows.collect()]  # one row per month


def refresh_warehouse(
    spark: SparkSession, root: str, arrivals: DataFrame, lines: DataFrame, staging: str
) -> DataFrame:
    """Take stream rows and delivered files into the warehouse under ``root``.

    ``arrivals`` holds whole days of arrival, ``lines`` whole files: each day and
    each file has its own folder in the raw table, which a repeated load replaces.
    Lines that do not land go to the quarantine table with their reason.  Each
    source is cleaned by itself; for an event that several have, the row from a
    file stays before one from the stream, and either before the stored one.
    ``staging`` is a folder for this load alone.

    Returns table_name, row_count, events and purchases of every stored table."""
    raw, quarantine = (layers.table_location(root, *t) for t in (layers.RAW_TABLE, QUARANTINE))
    parsed = _staged(spark, f"{staging}/parsed", lambda: feed.parse_feed_lines(lines))
    landed = parsed.filter("reason is null").withColumnRenamed("file_name", "source_file")
    day = F.concat(F.lit("stream/"), utc_date("arrival_time").cast("string"))
    streamed = arrivals.withColumn("source_file", day)
    columns = [*EVENT_COLUMNS, "source_file"]
    storage.replace_partitions(landed.select(columns).unionByName(streamed.select(columns)), raw, by=layers.RAW_PARTITION)

    def failed() -> DataFrame:
        new = parsed.filter("reason is not null").select("file_name", "line_no", "line", "reason")
        if not path_exists(spark, quarantine):
            return new
        files = parsed.select("file_name").distinct()
        return storage.parquet_scan(spark, quarantine).join(files, "file_name", "left_anti").unionByName(new)

    storage.parquet_sink(_staged(spark, f"{staging}/quarantine", failed), quarantine)

    delivered = cleaning.clean_events(landed)
    single, others = rows_without_keys(cleaning.clean_stored_events(streamed), delivered, EVENT_KEY)
    incoming = delivered.unionByName(single).unionByName(others)
    clean = layers.table_location(root, *layers.CLEAN_TABLE)
    incremental.merge_clean_rows(spark, incoming, clean, f"{staging}/clean")
    _update_summaries(spark, root, _months_of(spark, f"{staging}/clean"), staging)
    _update_reports(spark, root)
    return table_totals(spark, root, [*WAREHOUSE_TABLES, *layers.FIGURE_TABLES, QUARANTINE]).drop("layer")


def _remove_rows(
    spark: SparkSession, path: str, schema: StructType, by: Sequence[str], accounts: DataFrame, staging: str
) -> list[tuple]:
    """Rewrite the partitions of a table that have rows of ``accounts`` without
    these rows; returns the partitions' values."""
    table = spark.read.schema(schema).parquet(path)
    touched = _staged(
        spark, f"{staging}/touched", lambda: table.join(accounts, "user_id", "left_semi").select(*by).distinct()
    )
    values = [tuple(r) for r in touched.select(*by).collect()]  # one row per file or month
    if not values:
        return []

    def left() -> DataFrame:
        same = reduce(lambda a, b: a & b, [table[c].eqNullSafe(touched[c]) for c in by])
        return table.join(F.broadcast(touched), same, "left_semi").join(accounts, "user_id", "left_anti")

    rows = _staged(spark, f"{staging}/rows", left).select(*schema.names)
    storage.replace_partitions(rows, path, by=by, regroup=False)  # staged in the order of the table's files
    for v in set(values) - {tuple(r) for r in rows.select(*by).distinct().collect()}:
        storage.clear_partition(spark, path, dict(zip(by, v, strict=True)), schema)
    return values


def purge_accounts(spark: SparkSession, root: str, accounts: DataFrame, staging: str) -> DataFrame:
    """Remove all rows of ``accounts`` (user_id) from the warehouse under ``root``.

    Raw files and months without these accounts keep their files; rows without
    a user_id stay.  ``accounts`` may be computed from the warehouse itself.
    ``staging`` is a folder for this removal alone.  Afterwards every table is
    as if the accounts had never been delivered.

    Returns, per table, rows and events before and after; events are NULL for
    tables that do not count them."""
    measures = {"row_count": "rows", "events": "events"}

    def totals(when: str) -> DataFrame:
        # Here the clean table and the raw one do not count events.
        all_totals = table_totals(spark, root, WAREHOUSE_TABLES)
        events = F.when(F.col("layer") != F.lit(layers.CLEAN_TABLE[0]), F.col("events"))
        return all_totals.withColumn("events", events).select(
            "layer", "table_name", *[F.col(c).alias(f"{new}_{when}") for c, new in measures.items()]
        )

    before = _staged(spark, f"{staging}/before", lambda: totals("before"))
    gone = _staged(spark, f"{staging}/accounts", lambda: accounts.select("user_id").filter("user_id is not null").distinct())
    raw, clean = (layers.table_location(root, *t) for t in (layers.RAW_TABLE, layers.CLEAN_TABLE))
    _remove_rows(spark, raw, RAW_FILES, layers.RAW_PARTITION, gone, f"{staging}/raw")
    months = _remove_rows(spark, clean, CLEAN_SCHEMA, MONTH_PARTITION, gone, f"{staging}/clean")
    _update_summaries(spark, root, months, staging)
    _update_reports(spark, root)
    return before.join(totals("after"), ["layer", "table_name"]).select(
        "layer", "table_name", "rows_before", "rows_after", "events_before", "events_after"
    )


SUMMARY_KEYS = {
    "user_daily_behavior": ("user_id", "event_date"),
    "product_daily_sales": ("product_id", "event_date", "brand", "category_code"),
    "monthly_summary": ("event_year", "event_month"),
}


def _changed_events(spark: SparkSession, incoming: DataFrame, clean: str) -> DataFrame:
    """The clean rows that a merge of ``incoming`` removes from the stored table
    (change -1) and those it adds (1); rows it replaces by equal ones are neither."""
    months = [tuple(r) for r in incoming.select(*MONTH_PARTITION).distinct().collect()]  # one row per month
    stored = storage.partitioned_scan(spark, clean).filter(storage.months_predicate(months))
    return _net_changes(rows_with_keys(stored, incoming, EVENT_KEY), incoming)


def _net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The difference of two tables as signed rows, compared in all columns."""
    signed = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    net = signed.groupBy(*before.columns).agg(F.sum("change").cast("int").alias("change"))
    return net.filter("change <> 0").select("change", *before.columns)


def apply_corrections(spark: SparkSession, root: str, incoming_raw: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Merge raw rows into the clean table under ``root`` and carry what they
    change into the stored summaries.

    Only summary groups with a changed event are computed anew, from the clean
    rows of that group.  ``staging`` is a folder for this delivery alone; with
    it, a job that was stopped can run again and applies each change once.

    Returns per summary table its signed change rows: -1 for a row that went, 1
    for one that came."""
    path = layers.table_location(root, *layers.CLEAN_TABLE)
    incoming = _staged(spark, f"{staging}/incoming", lambda: cleaning.clean_events(incoming_raw))
    events = _staged(spark, f"{staging}/events", lambda: _changed_events(spark, incoming, path))
    incremental.merge_clean_rows(spark, events.filter("change = 1").select(*CLEAN_COLUMNS), path, f"{staging}/clean")
    clean = storage.partitioned_scan(spark, path).filter(
        storage.months_predicate([tuple(r) for r in events.select(*MONTH_PARTITION).distinct().collect()])
    )
    changes = {}
    for layer, name in layers.SUMMARY_TABLES:
        table, keys = layers.table_location(root, layer, name), SUMMARY_KEYS[name]
        groups = events.select(*keys).distinct()

        def changed(table: str = table, name: str = name, keys: tuple = keys, groups: DataFrame = groups) -> DataFrame:
            stored = storage.parquet_scan(spark, table)
            fresh = layers.SUMMARY_BUILDERS[name](rows_with_keys(clean, groups, keys))
            return _net_changes(rows_with_keys(stored, groups, keys), fresh)

        changes[name] = _staged(spark, f"{staging}/{name}-changes", changed)

        def corrected(table: str = table, keys: tuple = keys, rows: DataFrame = changes[name]) -> DataFrame:
            stored, gone = storage.parquet_scan(spark, table), rows.filter("change = -1")
            untouched, others = rows_without_keys(stored, gone, keys)
            return untouched.unionByName(others).unionByName(rows.filter("change = 1").select(*stored.columns))

        storage.parquet_sink(_staged(spark, f"{staging}/{name}", corrected), table)
    _update_reports(spark, root)
    return changes


def _grouped_rows(clean: str, raw_rows: str, events: str, tables: str = "") -> str:
    """DuckDB statement with a row per warehouse table: layer, table_name,
    row_count, events and purchases over the clean rows ``clean``."""
    distinct = lambda *keys: f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {clean}))"
    n, p = f"(SELECT count(*) FROM {clean})", f"(SELECT count(*) FROM {clean} WHERE event_type = 'purchase')"
    branded = f"FROM {clean} WHERE event_type = 'purchase' AND brand IS NOT NULL"
    return f"""
SELECT 'ods' AS layer, 'user_behavior' AS table_name, {raw_rows} AS row_count, NULL AS events, NULL AS purchases
UNION ALL SELECT 'dwd', 'user_behavior_clean', {n}, {events}, {p}
UNION ALL SELECT 'dws', 'user_daily_behavior', {distinct("user_id", "event_date")}, {n}, {p}
UNION ALL SELECT 'dws', 'product_daily_sales', {distinct("product_id", "event_date", "brand", "category_code")}, NULL, {p}
UNION ALL SELECT 'dws', 'monthly_summary', {distinct("event_year", "event_month")}, {n}, {p}
UNION ALL SELECT 'ads', 'brand_sales', (SELECT count(DISTINCT brand) {branded}), NULL, (SELECT count(*) {branded})
UNION ALL SELECT 'ads', 'hourly_active', {distinct("event_hour")}, {n}, {p}
{tables}"""


# DuckDB references for tests.  After the load, an event's row comes from the
# first of feed, stream and history that has a clean one.
REFRESH_WAREHOUSE_SQL = (
    incremental.LANDED_FEED_CTE
    + cleaning.clean_events_cte("landed", "of_feed", head=False)
    + cleaning.clean_events_cte("event_arrivals", "of_stream", head=False)
    + cleaning.clean_events_cte("shop_events", "of_history", head=False)
    + f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, event_time, event_type ORDER BY turn) AS place
    FROM (SELECT *, 1 AS turn FROM of_feed UNION ALL SELECT *, 2 FROM of_stream UNION ALL SELECT *, 3 FROM of_history)
), merged AS (SELECT * FROM ranked WHERE place = 1)
SELECT table_name, row_count, events, purchases FROM ({_grouped_rows(
    "merged",
    "(SELECT count(*) FROM shop_events) + (SELECT count(*) FROM event_arrivals) + (SELECT count(*) FROM landed)",
    "(SELECT count(*) FROM merged)",
    '''UNION ALL SELECT 'ads', 'funnel_conversion', 1, NULL, NULL
UNION ALL SELECT 'ads', 'value_tiers', 1, NULL, NULL
UNION ALL SELECT 'ods', 'quarantine', (SELECT count(*) FROM parsed_feed WHERE reason IS NOT NULL), NULL, NULL''',
)})
"""
)

PURGE_ACCOUNTS_SQL = f"""
WITH crawlers AS (SELECT user_id FROM ({customers.CRAWLER_USERS_SQL})),
clean_all AS (SELECT * FROM ({cleaning.CLEAN_EVENTS_SQL})),
clean_left AS (SELECT * FROM clean_all WHERE user_id NOT IN (SELECT user_id FROM crawlers)),
before AS ({_grouped_rows("clean_all", "(SELECT count(*) FROM shop_events)", "NULL")}),
after AS ({_grouped_rows(
    "clean_left",
    "(SELECT count(*) FROM shop_events WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM crawlers))",
    "NULL",
)})
SELECT layer, table_name, b.row_count AS rows_before, a.row_count AS rows_after,
       b.events AS events_before, a.events AS events_after
FROM before b JOIN after a USING (layer, table_name)
"""

# The difference of product_daily before and after the feed is merged.
SUMMARY_CHANGES_SQL = f"""
WITH before_rows AS ({summaries.PRODUCT_DAILY_SQL}),
merged AS ({incremental.MERGE_FEED_INTO_CLEAN_SQL}),
after_rows AS ({summaries.PRODUCT_DAILY_SQL.removeprefix(cleaning.CLEAN_EVENTS_CTE).replace("clean_events", "merged")})
SELECT -1 AS change, * FROM (SELECT * FROM before_rows EXCEPT SELECT * FROM after_rows)
UNION ALL SELECT 1, * FROM (SELECT * FROM after_rows EXCEPT SELECT * FROM before_rows)
"""
