"""CSV landing and Parquet sinks and scans.

Every write replaces the target completely (``mode("overwrite")``).  The
month-partitioned clean table is written with static partition overwrite,
set on the writer so a session default cannot change it; only
:func:`replace_partitions` overwrites selected partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, MONTH_PARTITION, RAW_SCHEMA
from shoplake.sources.csv_records import csv_records


def csv_scan(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files with a header row, also from folders below ``path``.

    Quotes within a quoted field are doubled; an empty field is NULL.  With
    ``multi_line``, quoted fields may hold line breaks; large files are still
    read in parts (see :mod:`shoplake.sources.csv_records`).

    By default the nine event columns are read with the declared raw schema,
    and ``enforceSchema=False`` makes a file whose header names other columns
    or another order fail instead of loading shifted values.  ``infer=True``
    asks Spark to infer the types instead, which costs an extra pass and lets
    one malformed value turn a column into strings.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, recursiveFileLookup=True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    if multi_line:
        records = csv_records(spark, path, RAW_SCHEMA.fieldNames())
        row = F.from_csv("record", RAW_SCHEMA.toDDL(), {"escape": '"'})
        return records.select(row.alias("row")).select("row.*")
    return reader.schema(RAW_SCHEMA).option("enforceSchema", False).csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read an unpartitioned Parquet table."""
    return spark.read.parquet(path)


def regrouped(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deal rows out by the ``by`` columns before a partitioned write.

    Without this, every task writes a file for every partition value it holds.
    Adaptive execution splits a large value between tasks and merges small
    ones, so that files come near the advisory partition size.
    """
    return df.hint("rebalance", *[F.col(c) for c in by])


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes within keep a file open per partition value, up to 32
    in a task.  Else Spark sorts all rows of a task by these values first, which
    takes as much memory or disk as the rows do."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "32")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def partitioned_sink(
    df: DataFrame, path: str, by: Sequence[str] = MONTH_PARTITION, regroup: bool = True
) -> None:
    """Replace a table, writing one folder per value of the ``by`` columns.

    Rows whose partition values are NULL go to Hive's default partition.
    ``regroup=False`` saves a shuffle where the rows of a value already lie
    together, as in delivered files.
    """
    with _unsorted_writes(df.sparkSession):
        (
            (regrouped(df, by) if regroup else df).write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*by)
            .parquet(path)
        )


def replace_partitions(
    df: DataFrame, path: str, by: Sequence[str] = MONTH_PARTITION, regroup: bool = True
) -> None:
    """Overwrite only the partitions that ``df`` has rows for.

    Partitions absent from ``df`` keep their files untouched (dynamic
    partition overwrite).  ``regroup`` is as in :func:`partitioned_sink`.
    """
    with _unsorted_writes(df.sparkSession):
        (
            (regrouped(df, by) if regroup else df).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(path)
        )


def clear_partition(spark: SparkSession, path: str, values: dict[str, object], schema: StructType) -> None:
    """Leave one partition of a table without rows."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = "/".join(names.getPartitionPathString(c, None if v is None else str(v)) for c, v in values.items())
    fields = [f for f in schema.fields if f.name not in values]
    parquet_sink(spark.createDataFrame([], StructType(fields)), f"{path.rstrip('/')}/{folder}")


def partitioned_scan(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the month-partitioned clean table in its original column order.

    The schema is declared, so partition values keep their int type and the
    partition columns do not move to the end of the schema.  A missing table is
    an error; with ``missing_ok``, for the sink of a stream that may have seen
    no rows, it reads as empty.
    """
    if missing_ok:
        return read_parquet_or_empty(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def months_predicate(months: Sequence[tuple]) -> F.Column:
    """Rows of the listed (year, month) partitions, NULL matching NULL; the
    predicate is on partition columns, so Spark prunes the other folders."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | (F.col("event_year").eqNullSafe(F.lit(y)) & F.col("event_month").eqNullSafe(F.lit(m)))
    return cond


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared schema; a table that was never
    written (a job that saw no rows) reads as empty."""
    from shoplake.sources.workspace import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_clean_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of the clean table; only that month's folder is listed and read."""
    df = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return df.filter(
        (F.col("event_year") == F.lit(year)) & (F.col("event_month") == F.lit(month))
    ).select(*CLEAN_COLUMNS)
