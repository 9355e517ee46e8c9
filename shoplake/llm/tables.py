"""Intermediate tables and global running totals shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplake.sources.workspace import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run within free their shuffle files when they end.

    For queries whose result is stored or collected: nothing reads the files
    again, and a long job would otherwise fill the disks with them."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: what follows reads the files, whichever executors
    are lost meanwhile, and every reader sees the same rows."""
    path = new_work_dir(df.sparkSession, purpose)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_bytes(
    batches: Iterator[pa.RecordBatch], at: int, limit: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text in column
    ``at``, or one row.

    Python objects made of a text take many times its bytes; Spark bounds
    batches by rows, which says nothing about long texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        upto, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = int(upto[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int
) -> DataFrame:
    """id, text and label of at most ``rows`` labelled documents, chosen by a
    hash of their id.  A NULL text is empty; an id with several labels gets the
    highest."""
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")  # at most ``rows`` ids


def with_own_id(docs: DataFrame, id_col: str, name: str = "_row") -> DataFrame:
    """Add ``name``: a whole number for every row that no other row has.

    It is the row's id where that is its own; rows that repeat an id or have
    none get numbers above all ids, and are stored with them, so that every
    reader sees the same."""
    keyed = docs.withColumn(name, F.col(id_col).cast("long"))
    counts = keyed.groupBy(name).agg(F.count("*").alias("_n")).filter(f"_n > 1 or {name} is null")
    shared = stored(counts.select(name), "repeated-ids")
    if shared.isEmpty():
        return keyed
    above = max(keyed.agg(F.max(name)).first()[0] or 0, 0) + 1
    same = keyed[name].eqNullSafe(shared[name])
    numbered = stored(
        keyed.join(shared, same, "left_semi").withColumn(name, F.lit(above) + F.monotonically_increasing_id()),
        "numbered-documents",
    )
    return keyed.join(shared, same, "left_anti").unionByName(numbered)


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the long column ``value`` over all rows that
    come earlier in ``order``.

    The rows are range-partitioned and sorted, every task sums its own range,
    and one offset per partition joins the ranges.  The result is stored, as
    a repeated run could draw other range bounds."""
    at = df.columns.index(value)
    schema = StructType(
        [*df.schema.fields, StructField("_part", IntegerType()), StructField("_within", LongType())]
    )
    names = schema.names

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = np.cumsum(values)
            within = pa.array(total + upto - values, pa.int64())
            parts = pa.array(np.full(len(values), part, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts, within], names=names)
            total += int(upto[-1]) if len(upto) else 0

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = stored(ranged.mapInArrow(sums, schema), "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        summed.groupBy("_part")
        .agg(F.max(F.col("_within") + F.col(value)).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per partition, whatever the size of the table.
    return summed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(name)
    )
