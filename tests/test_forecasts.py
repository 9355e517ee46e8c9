"""Forecasts: actual figures, error against last week's figures, and planted patterns."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from shoplake import catalog
from shoplake.operators import forecasts
from shoplake.operators.cleaning import clean_events
from shoplake.sources import tables
from tests.compare import assert_matches_sql, rows_of_spark


def test_actual_revenue_matches_reference_sql(spark, sf_small):
    found = catalog.category_revenue_forecast(spark, sf_small)
    assert found.columns == ["level1", "forecast_date", "actual_revenue", "forecast_revenue"]
    assert_matches_sql(found.drop("forecast_revenue"), forecasts.CATEGORY_REVENUE_ACTUALS_SQL, sf_small)


def test_forecast_beats_last_week_and_ignores_later_rows(spark, sf_mid):
    clean = clean_events(tables.shop_events(spark, sf_mid)).cache()
    week = forecasts.category_revenue_forecast(clean, forecasts.AS_OF - datetime.timedelta(7), 7)
    last = {(r.level1, r.forecast_date.weekday()): r.actual_revenue for r in week.collect()}
    rows = forecasts.category_revenue_forecast(clean).collect()
    error = lambda guess: sum((guess(r) - r.actual_revenue) ** 2 for r in rows)
    naive = error(lambda r: last.get((r.level1, r.forecast_date.weekday()), 0))
    assert error(lambda r: r.forecast_revenue) < 0.8 * naive
    assert all(r.forecast_revenue >= 0 for r in rows)
    past = forecasts.category_revenue_forecast(clean.filter(clean.event_date < forecasts.AS_OF)).drop("actual_revenue")
    assert rows_of_spark(past) == rows_of_spark(forecasts.category_revenue_forecast(clean).drop("actual_revenue"))


@pytest.mark.parametrize("noise", [0, 5])
def test_planted_season_and_trend_are_continued(noise):
    days = np.arange(84 + 14)
    series = 100 + 0.3 * days + np.where(days % 7 >= 5, 60, 0) + np.random.default_rng(1).normal(0, noise or 1e-9, len(days))
    found = forecasts.continue_series(series[:84], 0, 14)
    assert np.abs(found - series[84:]).mean() < 2 + 2 * noise
    assert (forecasts.continue_series(np.array([7.0]), 3, 2) >= 0).all()


def test_actual_spend_matches_reference_sql(spark, sf_mid):
    found = catalog.buyer_spend_forecast(spark, sf_mid)
    assert found.columns == ["user_id", "actual_spend", "forecast_spend"]
    assert_matches_sql(found.drop("forecast_spend"), forecasts.BUYER_SPEND_ACTUALS_SQL, sf_mid)


def test_spend_forecast_beats_the_mean_and_ignores_later_rows(spark, sf_mid):
    clean = clean_events(tables.shop_events(spark, sf_mid)).cache()
    rows = forecasts.buyer_spend_forecast(clean).collect()
    mean = np.mean([r.actual_spend for r in rows])
    error = lambda guess: sum((guess(r) - r.actual_spend) ** 2 for r in rows)
    assert error(lambda r: r.forecast_spend) < 0.97 * error(lambda r: mean)
    assert min(r.forecast_spend for r in rows) >= 0
    past = forecasts.buyer_spend_forecast(clean.filter(clean.event_date < forecasts.SPEND_AS_OF)).collect()
    assert {r.user_id: r.forecast_spend for r in past} == pytest.approx({r.user_id: r.forecast_spend for r in rows}, abs=0.011)


def test_spend_of_buyers_without_an_earlier_month(spark):
    rows = [(1, "purchase", -3, 20.0), (1, "purchase", 2, 5.5), (2, "purchase", -40, 9.0), (3, "view", -2, 9.0), (4, "purchase", 0, 9.0)]
    events = lambda r: spark.createDataFrame(r, "user_id long, event_type string, d int, price double").selectExpr(
        "*", f"date_add(date'{forecasts.SPEND_AS_OF}', d) AS event_date"
    )
    assert [tuple(r) for r in forecasts.buyer_spend_forecast(events(rows[:2])).collect()] == [(1, 5.5, 20.0)]
    assert {r.user_id for r in forecasts.buyer_spend_forecast(events(rows)).collect()} == {1, 2}
    assert forecasts.buyer_spend_forecast(events(rows[3:])).collect() == []
