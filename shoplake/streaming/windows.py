"""Event-time windows over the arrival stream.

Hourly counts with a watermark: Spark keeps each hour window open until
the watermark (the largest event time seen, less the allowed delay) passes
its end, then emits it once, final, in append mode; rows arriving after
their window was closed are dropped.  Copies of one event key are counted
once while the key is within the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.cleaning import is_valid_row
from shoplake.schema import EVENT_KEY
from shoplake.sources.storage import read_parquet_or_empty
from shoplake.streaming.source import run_until_caught_up

WATERMARK_DELAY = "2 hours"
WINDOW = "1 hour"


def watermarked_hourly_counts(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Final hourly event counts of valid rows, one row per closed window."""
    valid = stream.filter(is_valid_row() & F.col("event_time").isNotNull())
    return (
        valid.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(list(EVENT_KEY))
        .groupBy(F.window("event_time", WINDOW))
        .agg(F.count("*").alias("event_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_count",
        )
    )


def write_watermarked_hourly_counts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    writer = (
        watermarked_hourly_counts(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


WINDOW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
    ]
)


def read_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_parquet_or_empty(spark, sink, WINDOW_COUNTS_SCHEMA)
