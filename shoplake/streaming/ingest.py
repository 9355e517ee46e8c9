"""Raw ingestion of the arrival stream into a Parquet table, exactly once.

The file sink records every committed micro-batch in its own metadata log
next to the data, and the checkpoint records the source offsets; a restart
re-runs at most the uncommitted batch, whose files the log never lists, so
readers see every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import ARRIVAL_SCHEMA
from shoplake.sources.storage import read_parquet_or_empty
from shoplake.streaming.source import run_until_caught_up


def ingest_arrivals(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every arrival row, unchanged, to the Parquet table at ``sink``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of an ingested table."""
    return read_parquet_or_empty(spark, sink, ARRIVAL_SCHEMA)


# DuckDB reference for tests: the sink ends with every arrival row once.
RESUME_STREAM_INGEST_SQL = "SELECT * FROM event_arrivals"
