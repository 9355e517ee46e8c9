"""Dropping redelivered copies from the arrival stream.

A streaming aggregation keyed by the nine event columns keeps, in its
checkpointed state, the earliest delivery (smallest stream offset) of every
distinct event.  Each micro-batch emits the keys it touched with their
current earliest delivery; the batch's output is written under its batch
id, so a replay overwrites rather than duplicates.  Reading takes the
earliest delivery per key over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from shoplake.schema import ARRIVAL_SCHEMA, EVENT_COLUMNS, RAW_SCHEMA
from shoplake.sources.storage import read_parquet_or_empty
from shoplake.streaming.source import run_until_caught_up


def _earliest() -> F.Column:
    return F.min(F.struct("stream_offset", "arrival_time")).alias("first")


def dedup_arrivals(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Run the deduplicating aggregation until caught up."""
    updates = stream.groupBy(*EVENT_COLUMNS).agg(_earliest())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


def first_deliveries(spark: SparkSession, changes: str) -> DataFrame:
    """One row per distinct event: its earliest offset and arrival time,
    then the nine event columns."""
    schema = T.StructType(
        list(RAW_SCHEMA.fields)
        + [T.StructField("first", T.StructType([ARRIVAL_SCHEMA["stream_offset"], ARRIVAL_SCHEMA["arrival_time"]]))]
    )
    latest = read_parquet_or_empty(spark, changes, schema).groupBy(*EVENT_COLUMNS).agg(
        F.min("first").alias("first")
    )
    return latest.select(
        F.col("first.stream_offset").alias("stream_offset"),
        F.col("first.arrival_time").alias("arrival_time"),
        *EVENT_COLUMNS,
    )


# DuckDB reference for tests, over an ``event_arrivals`` view.
STREAM_DEDUP_EVENTS_SQL = """
SELECT min(stream_offset) AS stream_offset, arg_min(arrival_time, stream_offset) AS arrival_time,
       event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM event_arrivals
GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
"""
