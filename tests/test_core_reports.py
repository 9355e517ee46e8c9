"""Summaries and reports over cleaned shop events, checked against DuckDB."""

from __future__ import annotations

import pytest

from shoplake import catalog
from shoplake.operators import reports, summaries
from tests.compare import assert_matches_sql

CASES = [
    (catalog.user_daily, summaries.USER_DAILY_SQL),
    (catalog.product_daily, summaries.PRODUCT_DAILY_SQL),
    (catalog.monthly_summary, summaries.MONTHLY_SUMMARY_SQL),
    (catalog.user_funnel, reports.USER_FUNNEL_SQL),
    (catalog.funnel_conversion, reports.FUNNEL_CONVERSION_SQL),
    (catalog.brand_sales, reports.BRAND_SALES_SQL),
    (catalog.top_brands, reports.TOP_BRANDS_SQL),
    (catalog.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    (catalog.user_value, reports.USER_VALUE_SQL),
    (catalog.value_tiers, reports.VALUE_TIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sql, sf_small)


def test_brand_sales_order(spark, sf_mid):
    rows = catalog.brand_sales(spark, sf_mid).collect()
    keys = [(-r.total_revenue, r.brand) for r in rows]
    assert keys == sorted(keys)
    top = catalog.top_brands(spark, sf_mid).collect()
    assert [r.brand for r in top] == [r.brand for r in rows[:10]]


def test_monthly_and_hourly_order(spark, sf_small):
    months = [(r.event_year, r.event_month) for r in catalog.monthly_summary(spark, sf_small).collect()]
    assert months == sorted(months, key=lambda m: (m[0] is not None, m))
    hours = [r.event_hour for r in catalog.hourly_activity(spark, sf_small).collect()]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))
