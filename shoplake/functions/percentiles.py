"""Exact nearest-rank percentiles per group.

The nearest-rank p-th percentile of n values is the smallest value P with
at least p * n values <= P, that is the value at 1-based rank ceil(p * n).
Rows are first reduced to one row per (group, value) with its count, with
map-side partial aggregation, so a window sorts distinct values, not rows.
Fractions are exact decimals, so ceil(0.7 * 10) is 7, not 8.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_name: str = "n",
) -> DataFrame:
    """One row per group: ``count_name`` (rows with a non-NULL value) and one
    column per entry of ``quantiles`` holding that nearest-rank percentile."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)}
    )
    picks = []
    for name, q in quantiles.items():
        target = F.ceil(F.lit(Decimal(str(q))) * F.col("_n"))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.first("_n").cast("long").alias(count_name), *picks)
