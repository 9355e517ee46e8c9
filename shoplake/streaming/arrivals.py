"""Delivery delay of the arrival stream, per UTC hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import MICROS_PER_SECOND, utc_hour_start
from shoplake.functions.percentiles import nearest_rank

LATE_SECONDS = 300


def arrival_lag_stats(arrivals: DataFrame) -> DataFrame:
    """Per arrival hour: rows, rows with a known lag (arrival minus event
    time, in seconds, possibly negative), rows later than five minutes, the
    largest lag and nearest-rank 50th and 95th percentiles of the lag.
    Redeliveries count as rows."""
    lagged = arrivals.select(
        utc_hour_start("arrival_time").alias("hour_start"),
        ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_SECOND))).alias(
            "lag"
        ),
    )
    counts = lagged.groupBy("hour_start").agg(
        F.count("*").alias("row_count"),
        F.count("lag").alias("lagged_rows"),
        F.count_if(F.col("lag") > LATE_SECONDS).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )
    pct = nearest_rank(lagged, ["hour_start"], "lag", {"p50_lag_seconds": 0.5, "p95_lag_seconds": 0.95}, "_n")
    return counts.join(pct.drop("_n"), "hour_start", "left").select(
        "hour_start",
        "row_count",
        "lagged_rows",
        "late_rows",
        "max_lag_seconds",
        "p50_lag_seconds",
        "p95_lag_seconds",
    )


# DuckDB reference for tests, over an ``event_arrivals`` view.
ARRIVAL_LAG_STATS_SQL = """
WITH lagged AS (
    SELECT date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AS h,
           (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS lag
    FROM event_arrivals
)
SELECT timezone('UTC', h) AS hour_start, count(*) AS row_count, count(lag) AS lagged_rows,
       count(*) FILTER (WHERE lag > 300) AS late_rows, max(lag) AS max_lag_seconds,
       quantile_disc(lag, 0.5) AS p50_lag_seconds, quantile_disc(lag, 0.95) AS p95_lag_seconds
FROM lagged GROUP BY h
"""
