"""Side output of rows far behind the stream's event-time frontier.

A row is late when its event time is more than two hours before the
largest event time among rows with a smaller stream offset in its shard.
Every micro-batch stores the frontier that it leaves, one row per shard, and
starts from those of the batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.calendar import MICROS_PER_HOUR, MICROS_PER_SECOND
from shoplake.schema import ARRIVAL_SCHEMA
from shoplake.sources.storage import read_parquet_or_empty
from shoplake.streaming.source import run_until_caught_up

SHARD_BITS = 40
LATE_AFTER_MICROS = 2 * MICROS_PER_HOUR
_FRONTIER_SCHEMA = "_shard bigint, frontier timestamp, batch int"


def shard() -> F.Column:
    return F.shiftright(F.col("stream_offset"), SHARD_BITS)


def write_late_rows(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append late rows to the side table at ``sink`` until caught up.

    Rows and frontiers are stored under the number of their micro-batch, so a
    batch that runs again replaces what it wrote before."""
    frontiers = f"{sink.rstrip('/')}-frontiers"

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        known = read_parquet_or_empty(spark, frontiers, _FRONTIER_SCHEMA).filter(F.col("batch") < number)
        late = late_rows_batch(batch, known=known.groupBy("_shard").agg(F.max("frontier").alias("_known")))
        late.write.mode("overwrite").parquet(f"{sink}/batch={number}")
        left = batch.groupBy(shard().alias("_shard")).agg(F.max("event_time").alias("frontier"))
        left.write.mode("overwrite").parquet(f"{frontiers}/batch={number}")

    run_until_caught_up(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def late_rows_batch(
    arrivals: DataFrame, offsets_per_bucket: int = 1 << 16, known: DataFrame | None = None
) -> DataFrame:
    """The late rows of a bounded arrivals table: its eleven columns and
    behind_seconds.  ``known`` has the frontier (_known) that a _shard had
    reached before.

    The frontier before each row is a running maximum per shard; it is
    computed per (shard, offset bucket) and carried across buckets from a
    table with one row per bucket, so a large shard spreads over many tasks.
    """
    keyed = arrivals.withColumns(
        {"_shard": shard(), "_bucket": F.floor(F.col("stream_offset") / F.lit(offsets_per_bucket))}
    )
    within = Window.partitionBy("_shard", "_bucket").orderBy("stream_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inner = keyed.withColumn("_in", F.max("event_time").over(within))
    buckets = keyed.groupBy("_shard", "_bucket").agg(F.max("event_time").alias("_last"))
    earlier = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_shard", "_bucket", F.max("_last").over(earlier).alias("_cross"))
    if known is not None:
        buckets = buckets.join(known, "_shard", "left").withColumn("_cross", F.greatest("_cross", "_known"))
    frontier = F.greatest(F.col("_in"), F.col("_cross"))
    behind = F.unix_micros(frontier) - F.unix_micros("event_time")
    return (
        inner.join(buckets, ["_shard", "_bucket"])
        .filter(behind > F.lit(LATE_AFTER_MICROS))
        .select(*ARRIVAL_SCHEMA.fieldNames(), (behind / F.lit(float(MICROS_PER_SECOND))).alias("behind_seconds"))
    )


# DuckDB reference for tests, over an ``event_arrivals`` view.
STREAM_LATE_ROWS_SQL = """
WITH framed AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY stream_offset // 1099511627776 ORDER BY stream_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM event_arrivals
)
SELECT stream_offset, arrival_time, event_time, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session,
       (epoch_us(frontier) - epoch_us(event_time)) / 1000000.0 AS behind_seconds
FROM framed WHERE epoch_us(frontier) - epoch_us(event_time) > 7200000000
"""


LATE_ROWS_SCHEMA = T.StructType(list(ARRIVAL_SCHEMA.fields) + [T.StructField("behind_seconds", T.DoubleType())])


def read_late_rows(spark, sink: str) -> DataFrame:
    return read_parquet_or_empty(spark, sink, LATE_ROWS_SCHEMA).select(*LATE_ROWS_SCHEMA.names)
