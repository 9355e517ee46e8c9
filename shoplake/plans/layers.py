"""The layered warehouse build: raw landing (ods), clean detail (dwd),
summaries (dws) and reports (ads).

The clean table is computed once, written partitioned by year and month,
and read back for every summary and report, so deduplication runs a single
time; only rows that may have copies are shuffled in full width.  Row counts come from
``Observation`` metrics gathered while each table is written, not from a
second pass.

A build stops at the first layer that fails; no later layer is written.
Each build keeps a log of the tables it has finished, so a rerun with
``resume=True`` keeps those and rebuilds from the first one that is missing,
also when tables of an older build lie in the same folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning, reports, summaries
from shoplake.plans import checks
from shoplake.schema import EVENT_COLUMNS, MONTH_PARTITION
from shoplake.sources import storage

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
FIGURE_SCHEMA = "layer string, figure string, value double"
WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)

# (layer, table) pairs in build order.
RAW_TABLE = ("ods", "user_behavior")
RAW_PARTITION = ("source_file",)
CLEAN_TABLE = ("dwd", "user_behavior_clean")
SUMMARY_TABLES = (
    ("dws", "user_daily_behavior"),
    ("dws", "product_daily_sales"),
    ("dws", "monthly_summary"),
)
REPORT_TABLES = (("ads", "brand_sales"), ("ads", "hourly_active"))
# Tables of one row, published beside the seven tables of a build.
FIGURE_TABLES = (("ads", "funnel_conversion"), ("ads", "value_tiers"))

SUMMARY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user_daily_behavior": summaries.user_daily,
    "product_daily_sales": summaries.product_daily,
    "monthly_summary": summaries.monthly_summary,
}
REPORT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "brand_sales": reports.brand_sales,
    "hourly_active": reports.hourly_activity,
}
FIGURE_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "funnel_conversion": reports.funnel_conversion,
    "value_tiers": reports.value_tiers,
}


class LayerBuildError(RuntimeError):
    """A layer failed; the tables listed in ``built`` were written before it."""

    def __init__(self, layer: str, table: str, built: list[tuple[str, str, int]], cause: Exception):
        super().__init__(f"building {layer}/{table} failed: {cause}")
        self.layer, self.table, self.built, self.__cause__ = layer, table, built, cause


def table_location(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], name: str) -> int:
    """Write ``df`` and return the number of rows written, counted on the way."""
    obs = Observation(f"rows_{name}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


@dataclass
class _Step:
    layer: str
    table: str
    by: Sequence[str] | None
    make: Callable[[], DataFrame]


def _write_table(df: DataFrame, path: str, by: Sequence[str] | None) -> None:
    if by is None:
        storage.parquet_sink(df, path)
    else:
        # Delivered files lie together in the raw table as they are, and each
        # holds events of few months.
        storage.partitioned_sink(df, path, by, regroup=False)


def _run_steps(spark: SparkSession, root: str, steps: list[_Step], resume: bool) -> list[tuple[str, str, int]]:
    log = f"{root.rstrip('/')}/build_log"
    finished: dict[tuple[str, str], int] = {}
    if resume:
        rows = storage.read_parquet_or_empty(spark, log, BUILD_SCHEMA).collect()
        finished = {(r.layer, r.table_name): r.row_count for r in rows}
    else:
        storage.parquet_sink(spark.createDataFrame([], BUILD_SCHEMA), log)
    built: list[tuple[str, str, int]] = []
    for step in steps:
        rows = finished.get((step.layer, step.table))
        if rows is None:
            path = table_location(root, step.layer, step.table)
            try:
                rows = write_counted(step.make(), lambda d: _write_table(d, path, step.by), step.table)
                done = spark.createDataFrame([(step.layer, step.table, rows)], BUILD_SCHEMA)
                done.coalesce(1).write.mode("append").parquet(log)
            except Exception as exc:
                raise LayerBuildError(step.layer, step.table, built, exc) from exc
        built.append((step.layer, step.table, rows))
    return built


def build_layers(spark: SparkSession, raw: DataFrame, root: str, resume: bool = False) -> DataFrame:
    """Build the seven warehouse tables under ``root`` in layer order, and beside
    them the funnel and value-tier figures and a table of all figures that the
    layers report (see :func:`layer_figures`).

    Returns one row for each of the seven: layer, table name and rows written.
    A raw table with a ``source_file`` is stored with a folder per file.  Raises
    :class:`LayerBuildError` at the first failing layer, and
    :class:`~shoplake.plans.checks.ConsistencyError` when the totals of the
    stored tables disagree.  With ``resume``,
    the tables that the last build finished are kept and the others rebuilt.
    """
    clean_path = table_location(root, *CLEAN_TABLE)

    def stored_clean() -> DataFrame:
        return storage.partitioned_scan(spark, clean_path)

    steps = [
        _Step(*RAW_TABLE, RAW_PARTITION if set(RAW_PARTITION) < set(raw.columns) else None, lambda: raw),
        _Step(*CLEAN_TABLE, MONTH_PARTITION, lambda: cleaning.clean_stored_events(
            storage.parquet_scan(spark, table_location(root, *RAW_TABLE)))),
    ]
    steps += [_Step(layer, t, None, (lambda b=SUMMARY_BUILDERS[t]: b(stored_clean())))
              for layer, t in SUMMARY_TABLES]
    steps += [_Step(layer, t, None, (lambda b=REPORT_BUILDERS[t]: b(stored_clean())))
              for layer, t in REPORT_TABLES]
    steps += [_Step(layer, t, None, (lambda b=FIGURE_BUILDERS[t]: b(stored_clean())))
              for layer, t in FIGURE_TABLES]
    built = _run_steps(spark, root, steps, resume)
    check_layers(spark, root)
    store_figures(spark, root)
    return spark.createDataFrame([b for b in built if b[:2] not in FIGURE_TABLES], BUILD_SCHEMA)


def named_values(row: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Turn columns into rows: figure (its new name) and value (double)."""
    cells = [F.struct(F.lit(new).alias("figure"), F.col(c).cast("double").alias("value")) for c, new in names.items()]
    return row.select(F.inline(F.array(*cells)))


def layer_figures(spark: SparkSession, root: str) -> DataFrame:
    """What the layers stored under ``root`` report: layer, figure and value.

    ods: rows.  dwd: NULLs of every event column of the raw table, clean rows,
    and the rows that cleaning removed.  dws and ads: rows per table.  ads also:
    every funnel and value-tier figure.  Raw events are scanned once."""
    table = lambda layer, name: storage.parquet_scan(spark, table_location(root, layer, name))
    raw = table(*RAW_TABLE).agg(
        F.count("*").alias("raw_rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in EVENT_COLUMNS]
    )
    clean = storage.partitioned_scan(spark, table_location(root, *CLEAN_TABLE)).agg(F.count("*").alias("clean_rows"))
    both = raw.crossJoin(clean).withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))  # one row each
    nulls = {f"null_{c}": f"dwd.null_{c}" for c in EVENT_COLUMNS}
    counts = {"raw_rows": "ods.row_count", "clean_rows": "dwd.row_count", "removed_rows": "dwd.removed_rows"}
    named = named_values(both, counts | nulls)
    parts = [named.select(F.split_part("figure", F.lit("."), F.lit(1)).alias("layer"),
                          F.split_part("figure", F.lit("."), F.lit(2)).alias("figure"), "value")]
    for layer, name in SUMMARY_TABLES + REPORT_TABLES:
        rows = table(layer, name).agg(F.count("*").alias("n"))
        parts.append(named_values(rows, {"n": name}).select(F.lit(layer).alias("layer"), "figure", "value"))
    for layer, name in FIGURE_TABLES:
        row = table(layer, name)
        figures = named_values(row, {c: c for c in row.columns})
        parts.append(figures.select(F.lit(layer).alias("layer"), "figure", "value"))
    return reduce(DataFrame.unionByName, parts)


def store_figures(spark: SparkSession, root: str) -> None:
    storage.parquet_sink(layer_figures(spark, root).coalesce(1), f"{root.rstrip('/')}/figures")


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """The figures stored by the last build or refresh."""
    return spark.read.schema(FIGURE_SCHEMA).parquet(f"{root.rstrip('/')}/figures")


def build_from_csv(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Build the warehouse from a folder of CSV files with the nine event columns.

    A file with another header stops the build.  Returns the stored figures."""
    build_layers(spark, storage.csv_scan(spark, folder, multi_line=True), root)
    return read_figures(spark, root)


def check_layers(spark: SparkSession, root: str) -> DataFrame:
    """Compare the totals of the tables stored under ``root``; raises when any differ."""
    clean = storage.partitioned_scan(spark, table_location(root, *CLEAN_TABLE))
    stored = {t: storage.parquet_scan(spark, table_location(root, layer, t)) for layer, t in SUMMARY_TABLES + REPORT_TABLES}
    result = checks.layer_consistency(clean, stored)
    return checks.require_consistent(spark.createDataFrame(result.collect(), result.schema))


def write_clean(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Clean ``raw`` and store it partitioned by year and month; returns rows kept."""
    return write_counted(
        cleaning.clean_stored_events(raw), lambda d: storage.partitioned_sink(d, path, regroup=False), "clean"
    )


def build_summaries(spark: SparkSession, clean_path: str, root: str) -> DataFrame:
    """Write the three summary tables from the stored clean table.

    Each write replaces the previous table.  Returns table name and rows
    written per table.
    """
    clean = storage.partitioned_scan(spark, clean_path)
    rows = []
    for layer, table in SUMMARY_TABLES:
        path = table_location(root, layer, table)
        df = SUMMARY_BUILDERS[table](clean)
        rows.append((table, write_counted(df, lambda d: storage.parquet_sink(d, path), table)))
    return spark.createDataFrame(rows, WRITTEN_SCHEMA)


@dataclass
class ReportBuild:
    """What the report job stores: two tables, and two rows of figures."""

    tables: DataFrame
    funnel: DataFrame
    tiers: DataFrame


def build_reports(spark: SparkSession, clean_path: str, root: str) -> ReportBuild:
    """Write brand sales and hourly activity from the stored clean table, and
    publish the one-row funnel and value-tier figures as tables beside them."""
    clean = storage.partitioned_scan(spark, clean_path)
    rows = []
    for layer, table in REPORT_TABLES:
        path = table_location(root, layer, table)
        df = REPORT_BUILDERS[table](clean)
        rows.append((table, write_counted(df, lambda d: storage.parquet_sink(d, path), table)))

    def published(figures: DataFrame, table: str) -> DataFrame:
        path = table_location(root, "ads", table)
        storage.parquet_sink(figures, path)
        return storage.parquet_scan(spark, path)

    return ReportBuild(
        tables=spark.createDataFrame(rows, WRITTEN_SCHEMA),
        funnel=published(FIGURE_BUILDERS["funnel_conversion"](clean), "funnel_conversion"),
        tiers=published(FIGURE_BUILDERS["value_tiers"](clean), "value_tiers"),
    )


# DuckDB reference for tests: the seven row counts of a build over a
# ``shop_events`` view.
BUILD_LAYERS_SQL = cleaning.CLEAN_EVENTS_CTE + """
SELECT 'ods' AS layer, 'user_behavior' AS table_name, (SELECT count(*) FROM shop_events) AS row_count
UNION ALL SELECT 'dwd', 'user_behavior_clean', (SELECT count(*) FROM clean_events)
UNION ALL SELECT 'dws', 'user_daily_behavior',
    (SELECT count(*) FROM (SELECT DISTINCT user_id, event_date FROM clean_events))
UNION ALL SELECT 'dws', 'product_daily_sales',
    (SELECT count(*) FROM (SELECT DISTINCT product_id, event_date, brand, category_code FROM clean_events))
UNION ALL SELECT 'dws', 'monthly_summary',
    (SELECT count(*) FROM (SELECT DISTINCT event_year, event_month FROM clean_events))
UNION ALL SELECT 'ads', 'brand_sales',
    (SELECT count(DISTINCT brand) FROM clean_events WHERE event_type = 'purchase')
UNION ALL SELECT 'ads', 'hourly_active',
    (SELECT count(*) FROM (SELECT DISTINCT event_hour FROM clean_events))
"""

_NULLS = "".join(
    f"UNION ALL SELECT 'dwd', 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM shop_events\n" for c in EVENT_COLUMNS
)
# The same for the figures that the layers report.
LAYER_FIGURES_SQL = f"""
WITH built AS ({BUILD_LAYERS_SQL}), rows_of AS (
    SELECT max(row_count) FILTER (WHERE layer = 'ods') AS raw_rows,
           max(row_count) FILTER (WHERE layer = 'dwd') AS clean_rows FROM built
)
SELECT layer, CASE WHEN layer IN ('ods', 'dwd') THEN 'row_count' ELSE table_name END AS figure,
       CAST(row_count AS DOUBLE) AS value FROM built
UNION ALL SELECT 'dwd', 'removed_rows', raw_rows - clean_rows FROM rows_of
{_NULLS}
UNION ALL SELECT 'ads', unnest(['{"', '".join(reports.FUNNEL_FIGURES)}']), unnest([{", ".join(reports.FUNNEL_FIGURES)}])
FROM ({reports.FUNNEL_CONVERSION_SQL})
UNION ALL SELECT 'ads', unnest(['{"', '".join(reports.TIER_FIGURES)}']), unnest([{", ".join(reports.TIER_FIGURES)}])
FROM ({reports.VALUE_TIERS_SQL})
"""

BUILD_SUMMARIES_SQL = f"""
SELECT table_name, row_count FROM ({BUILD_LAYERS_SQL}) WHERE layer = 'dws'
"""

BUILD_REPORTS_SQL = f"""
SELECT table_name, row_count FROM ({BUILD_LAYERS_SQL}) WHERE layer = 'ads'
"""

READ_CLEAN_MONTH_SQL = cleaning.CLEAN_EVENTS_CTE + """
SELECT * FROM clean_events WHERE event_year = 2023 AND event_month = 11
"""
