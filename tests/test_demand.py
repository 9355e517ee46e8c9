"""Repurchase curve, price elasticity and reach sketches."""

from __future__ import annotations

import os

import pytest

from shoplake import catalog
from shoplake.operators import prices, sketches
from shoplake.sources.workspace import new_work_dir
from tests.compare import rows_of_spark


def test_planted_elasticity_is_found(spark):
    rows = []
    for product, (base, sold) in enumerate([(10.0, 20), (500.0, 40), (7.0, 0)]):
        for day, move in enumerate([-0.2, -0.1, 0.0, 0.1, 0.2]):
            bought = round(sold * (1 - 1.5 * move))
            rows += [(product, "a.b", day, base * (1 + move), "purchase")] * bought
            rows += [(product, "a.b", day, base * (1 + move), "view")] * 3
    clean = spark.createDataFrame(rows, "product_id long, category_code string, d int, price double, event_type string")
    clean = clean.selectExpr("*", "date_add(date'2024-01-01', d) AS event_date")
    assert [tuple(r) for r in prices.price_elasticity(clean).collect()] == [("a.b", 2, 10, -1.5)]


def test_reach_of_all_ranges(spark, sf_mid):
    clean = catalog.clean_shop_event_keys(spark, sf_mid).select("user_id", "event_date").cache()
    path = new_work_dir(spark, "test-reach")
    sketches.store_daily_reach(clean, path)
    found = {(r.from_date, r.to_date): r.approx_users for r in sketches.reach_of_ranges(spark.read.parquet(path)).collect()}
    users = {}
    for r in clean.filter("event_date is not null").distinct().collect():
        users.setdefault(r.event_date, set()).add(r.user_id)
    days = sorted(users)
    assert len(found) == len(days) * (len(days) + 1) // 2
    for i, first in enumerate(days):
        seen = set()
        for last in days[i:]:
            seen |= users[last]
            assert abs(found[first, last] - len(seen)) <= 0.05 * len(seen)
    # A new day leaves the stored ones alone, and repeated rows change nothing.
    files = lambda: {f for d, _, fs in os.walk(path.removeprefix("file:")) for f in fs if f.endswith(".parquet")}
    before = files()
    sketches.store_daily_reach(spark.sql("SELECT 1L AS user_id, date'2030-01-01' AS event_date"), path)
    assert before < files()
    sketches.store_daily_reach(clean.union(clean), path)
    again = sketches.reach_of_ranges(spark.read.parquet(path).filter("event_date < date'2030-01-01'"))
    assert rows_of_spark(again) == sorted(rows_of_spark(spark.createDataFrame([(*k, v) for k, v in found.items()], again.schema)), key=repr)
