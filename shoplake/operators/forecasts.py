"""Forecasts of daily revenue and of what each buyer will spend.

Revenue is summed per category and day in Spark; what is left is one short
series per category, which a regression continues: a level, a trend and a
weekday pattern.  Trend and pattern are held near zero as long as the noise of
the series could explain them, so sparse categories get their mean and busy
ones their season.

A buyer's spend next month follows from what they did in the last one, in the
way in which last month's spend followed from the month before.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.schema import CART, PURCHASE, VIEW
from shoplake.sources.workspace import shared_root

AS_OF = datetime.date(2023, 12, 18)
HORIZON_DAYS = 14
SPEND_AS_OF = datetime.date(2023, 12, 1)
SPEND_DAYS = 31
#: What a month tells about a buyer; each count is used as it is and as its logarithm.
ACTIVITY = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
#: How far :func:`buyer_spend_forecast` holds its weights near zero.
SPEND_PENALTY = 0.1
#: How far trend (per four weeks) and weekdays usually move revenue, as a share of its level.
USUAL_EFFECT = 0.2


def continue_series(revenue: np.ndarray, first_weekday: int, days: int) -> np.ndarray:
    """The next ``days`` values of a daily series, none below zero.

    Ridge regression whose penalty is the noise's variance over that of the
    usual effects, found in two passes."""
    n = len(revenue)
    at = np.arange(n + days)
    weekday = (at[:, None] + first_weekday) % 7 == np.arange(7)
    trend = (at - (n - 1) / 2) / 28
    x = np.column_stack([np.ones(n + days), trend, weekday - 1 / 7])
    level = revenue.mean()
    noise = revenue.var()
    fitted = np.full(n + days, level)
    for _ in range(2):
        penalty = np.full(9, noise / max((USUAL_EFFECT * level) ** 2, 1e-12) + 1e-9)
        penalty[0] = 0
        weights = np.linalg.solve(x[:n].T @ x[:n] + np.diag(penalty), x[:n].T @ revenue)
        fitted = x @ weights
        noise = ((revenue - fitted[:n]) ** 2).mean()
    return np.maximum(fitted[n:], 0)


def category_revenue_forecast(
    clean: DataFrame, as_of: datetime.date = AS_OF, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast and actual revenue per top-level category and day, for ``days``
    days from ``as_of`` on.

    Categories are those with a purchase before ``as_of``; days without sales
    count as zero.  The forecast uses earlier rows only."""
    top = F.split_part("category_code", F.lit("."), F.lit(1))
    daily = (
        clean.filter(
            (F.col("event_type") == PURCHASE) & F.col("category_code").isNotNull() & F.col("event_date").isNotNull()
            & (F.col("event_date") < F.date_add(F.lit(as_of), days))
        )
        .groupBy(top.alias("level1"), "event_date").agg(M.money_sum().alias("revenue"))
    )

    def continued(series: pd.DataFrame) -> pd.DataFrame:
        before = series["event_date"] < as_of
        past = pd.Series(series["revenue"][before].astype(float).to_numpy(), pd.to_datetime(series["event_date"][before]))
        if past.empty:
            return pd.DataFrame({"level1": [], "forecast_date": [], "forecast_revenue": []})
        past = past.reindex(pd.date_range(past.index.min(), as_of - datetime.timedelta(1)), fill_value=0.0)
        return pd.DataFrame({
            "level1": series["level1"].iloc[0],
            "forecast_date": [as_of + datetime.timedelta(i) for i in range(days)],
            "forecast_revenue": continue_series(past.to_numpy(), past.index[0].weekday(), days),
        })

    # A group has a row per day with sales, however many purchases there are.
    forecast = daily.groupBy("level1").applyInPandas(
        continued, "level1 string, forecast_date date, forecast_revenue double"
    )
    actual = daily.select("level1", F.col("event_date").alias("forecast_date"), M.round_money(F.col("revenue")).alias("actual"))
    return forecast.join(actual, ["level1", "forecast_date"], "left").select(
        "level1", "forecast_date", F.coalesce("actual", F.lit(0.0)).alias("actual_revenue"), "forecast_revenue"
    )


def buyer_spend_forecast(clean: DataFrame, as_of: datetime.date = SPEND_AS_OF, days: int = SPEND_DAYS) -> DataFrame:
    """Forecast and actual spend, for ``days`` days from ``as_of`` on, of every
    user who bought before.

    A regression learns how the spend of the last ``days`` days followed from
    the views, carts and purchases of as many days before.  It sees earlier rows
    only.  Without buyers that early, each is expected to spend what they spent
    in the last ``days`` days."""
    shared_root(clean.sparkSession)
    ago = F.date_diff(F.lit(as_of), "event_date")
    within = lambda first: ago.between(first, first + days - 1)
    counts = [
        F.count_if(within(first) & (F.col("event_type") == F.lit(kind))).cast("double").alias(f"{name}_{when}")
        for when, first in [("last", 1), ("before", 1 + days)] for name, kind in ACTIVITY.items()
    ]
    bought = F.col("event_type") == F.lit(PURCHASE)
    users = (
        clean.filter(F.col("event_date") < F.date_add(F.lit(as_of), days)).groupBy("user_id")
        .agg(
            F.max(F.when(bought, ago)).alias("_first_purchase"),
            M.round_money(M.money_sum_where(bought & within(1 - days))).alias("actual_spend"),
            M.round_money(M.money_sum_where(bought & within(1))).alias("last_spend"),
            *counts,
        )
        .filter("_first_purchase > 0").checkpoint()
    )
    inputs = lambda when: [f(F.col(f"{name}_{when}")) for name in ACTIVITY for f in (lambda c: c, F.log1p)]
    names = [f"x{i}" for i in range(2 * len(ACTIVITY))]
    known = users.filter(F.col("_first_purchase") > days).select(
        "last_spend", *(x.alias(name) for x, name in zip(inputs("before"), names, strict=True))
    )
    forecast = F.col("last_spend")
    if not known.isEmpty():
        line = LinearRegression(labelCol="last_spend", regParam=SPEND_PENALTY, solver="normal").fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(known)
        )
        forecast = F.lit(float(line.intercept))
        for weight, x in zip(line.coefficients, inputs("last"), strict=True):
            forecast += F.lit(float(weight)) * x
    return users.select("user_id", "actual_spend", F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_spend"))


# DuckDB reference for tests: all columns but the forecast itself.
BUYER_SPEND_ACTUALS_SQL = CLEAN_EVENTS_CTE + f"""
SELECT user_id, coalesce(CAST(round(sum(CAST(price AS DECIMAL(30, 9))) FILTER (
           WHERE event_date BETWEEN DATE '{SPEND_AS_OF}' AND DATE '{SPEND_AS_OF}' + {SPEND_DAYS - 1}
       ), 2) AS DOUBLE), 0) AS actual_spend
FROM clean_events WHERE event_type = 'purchase'
GROUP BY user_id HAVING min(event_date) < DATE '{SPEND_AS_OF}'
"""

CATEGORY_REVENUE_ACTUALS_SQL = CLEAN_EVENTS_CTE + f"""
, sold AS (
    SELECT split_part(category_code, '.', 1) AS level1, event_date, price FROM clean_events
    WHERE event_type = 'purchase' AND category_code IS NOT NULL AND event_date IS NOT NULL
), days AS (
    SELECT DISTINCT level1, CAST(DATE '{AS_OF}' + CAST(i AS INTEGER) AS DATE) AS forecast_date
    FROM sold, range({HORIZON_DAYS}) AS r(i) WHERE event_date < DATE '{AS_OF}'
)
SELECT d.level1, forecast_date,
       coalesce(CAST(round(sum(CAST(price AS DECIMAL(30, 9))), 2) AS DOUBLE), 0) AS actual_revenue
FROM days d LEFT JOIN sold s ON s.level1 = d.level1 AND s.event_date = d.forecast_date
GROUP BY ALL
"""
