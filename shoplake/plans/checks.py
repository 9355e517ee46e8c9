"""Consistency checks between the clean table, the summaries and the reports.

Totals that several tables carry must agree: every clean row appears once
in the user-day, month and hour aggregates, and every purchase row once in
each purchase measure.  The checks read the stored tables, so they also find a
table that was damaged or not refreshed; each actual figure is one aggregate
over the table that carries it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import reports
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import PURCHASE


class ConsistencyError(AssertionError):
    """Raised when a layer disagrees with the clean table."""


def _total(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("actual"))


def layer_consistency(clean: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: name, expected, actual and whether they agree.

    ``stored`` has the summary and report tables by name; the figures per user,
    which no table stores, come from ``clean``."""
    expected = clean.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_type") == F.lit(PURCHASE)).alias("purchases"),
    )
    user_daily = stored["user_daily_behavior"]
    product_daily = stored["product_daily_sales"]
    monthly = stored["monthly_summary"]
    hourly = stored["hourly_active"]
    funnel = reports.user_funnel(clean)
    value = reports.user_value(clean)
    tiers = reports.value_tiers(clean)
    checks = [
        ("user_daily_events", "rows", _total(user_daily, "total_events")),
        ("monthly_events", "rows", _total(monthly, "total_events")),
        ("hourly_events", "rows", _total(hourly, "event_count")),
        ("user_daily_purchases", "purchases", _total(user_daily, "purchase_count")),
        ("product_daily_purchases", "purchases", _total(product_daily, "purchase_count")),
        ("monthly_purchases", "purchases", _total(monthly, "total_purchases")),
        ("user_funnel_purchases", "purchases", _total(funnel, "purchase_count")),
        ("hourly_purchases", "purchases", _total(hourly, "purchase_count")),
        ("user_value_purchases", "purchases", _total(value, "frequency")),
    ]
    actuals = [
        actual.select(F.lit(name).alias("check_name"), F.lit(measure).alias("measure"), "actual")
        for name, measure, actual in checks
    ]
    actuals.append(
        tiers.select(
            F.lit("value_tiers_total").alias("check_name"),
            F.lit("buyers").alias("measure"),
            (F.col("high_value") + F.col("mid_value") + F.col("low_value") + F.col("unclassified"))
            .cast("long")
            .alias("actual"),
        )
    )
    expected_long = expected.select(
        F.inline(
            F.array(
                F.struct(F.lit("rows").alias("measure"), F.col("rows").alias("expected")),
                F.struct(F.lit("purchases").alias("measure"), F.col("purchases").alias("expected")),
            )
        )
    ).unionByName(value.agg(F.lit("buyers").alias("measure"), F.count("*").alias("expected")))
    return (
        reduce(DataFrame.unionByName, actuals)
        .join(expected_long, "measure")
        .select(
            "check_name",
            "expected",
            "actual",
            (F.col("expected") == F.col("actual")).alias("passed"),
        )
    )


def require_consistent(checks: DataFrame) -> DataFrame:
    """Raise :class:`ConsistencyError` when any check failed; return the checks."""
    failed = checks.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(r.check_name for r in failed)
        raise ConsistencyError(f"layer checks failed: {names}")
    return checks


# DuckDB reference for tests: on a correct build every check passes, so
# each expected and actual figure is the clean row, purchase or buyer count.
LAYER_CONSISTENCY_CHECK_SQL = CLEAN_EVENTS_CTE + """
, figures AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS n_buyers
    FROM clean_events
)
SELECT check_name, expected, expected AS actual, true AS passed
FROM figures, (VALUES ('user_daily_events', 'rows'), ('monthly_events', 'rows'),
                      ('hourly_events', 'rows'), ('user_daily_purchases', 'purchases'),
                      ('product_daily_purchases', 'purchases'), ('monthly_purchases', 'purchases'),
                      ('user_funnel_purchases', 'purchases'), ('hourly_purchases', 'purchases'),
                      ('user_value_purchases', 'purchases'), ('value_tiers_total', 'buyers')) AS c(check_name, measure),
     LATERAL (SELECT CASE measure WHEN 'rows' THEN n_rows WHEN 'purchases' THEN n_purchases
                                  ELSE n_buyers END AS expected)
"""
