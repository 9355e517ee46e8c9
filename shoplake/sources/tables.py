"""Source tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
EVENT_ARRIVALS = "event_arrivals"
FEED_LINES = "feed_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shop_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed event history: the nine event columns plus ``source_file``."""
    return read_table(spark, root, SHOP_EVENTS)


def event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The live arrival stream as a bounded table, one row per delivery."""
    return read_table(spark, root, EVENT_ARRIVALS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files, one row per line: file_name, line_no, line."""
    return read_table(spark, root, FEED_LINES)
