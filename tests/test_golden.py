"""Hand-worked edge cases: a small CSV delivery run through every layer.

The rows below are made up for the test; each user exercises one rule
(thresholds, half-cent means, NULL brands, a month without views, the
survivor among duplicates, removal-only users, NULL times and every reason
to reject a row).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.operators import cleaning, quality, reports, summaries
from shoplake.sources import storage

GOLDEN_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-01 09:00:00 UTC,view,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:01:00 UTC,cart,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:02:00 UTC,purchase,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:03:00 UTC,purchase,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:04:00 UTC,purchase,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:05:00 UTC,purchase,10,1,tech.phone,acme,100.00,1,s1
2019-10-01 09:06:00 UTC,purchase,10,1,tech.phone,acme,100.00,1,s1
2019-10-02 16:00:00 UTC,purchase,20,2,home.lamp,zenith,100.00,2,s2
2019-10-02 16:01:00 UTC,purchase,20,2,home.lamp,zenith,100.00,2,s2
2019-10-02 16:02:00 UTC,purchase,20,2,home.lamp,zenith,100.00,2,s2
2019-10-02 16:03:00 UTC,purchase,20,2,home.lamp,zenith,100.00,2,s2
2019-10-02 16:04:00 UTC,purchase,20,2,home.lamp,zenith,99.99,2,s2
2019-10-02 16:10:00 UTC,purchase,30,3,,bolt,1.00,3,s3
2019-10-02 16:11:00 UTC,purchase,30,3,,bolt,1.01,3,s3
2019-10-02 16:12:00 UTC,purchase,30,3,,,5.00,3,s3
2019-11-01 00:00:00 UTC,purchase,40,2000000000000000001,toys.ball,core,2.01,4,s4
2019-10-31 23:59:59 UTC,view,10,1,tech.phone,acme,0.00,5,s5
2019-10-31 23:59:59 UTC,view,10,1,tech.phone,acme,95.00,5,s5b
2019-10-31 23:59:59 UTC,view,10,1,tech.phone,acme,90.00,5,s5
2019-10-31 23:59:59 UTC,view,10,1,tech.phone,acme,90.00,5,s5
2019-10-01 09:30:00 UTC,remove_from_cart,10,1,tech.phone,acme,60.00,6,
,view,10,1,tech.phone,acme,100.00,7,s7
2019-10-03 10:00:00 UTC,view,10,1,tech.phone,acme,100.00,,s8
2019-10-03 10:01:00 UTC,view,,1,tech.phone,acme,100.00,8,s8
2019-10-03 10:02:00 UTC,,10,1,tech.phone,acme,100.00,8,s8
2019-10-03 10:03:00 UTC,VIEW,10,1,tech.phone,acme,100.00,8,s8
2019-10-03 10:04:00 UTC,purchase,10,1,tech.phone,acme,-1.00,8,s8
2019-10-03 10:05:00 UTC,purchase,10,1,tech.phone,acme,,8,s8
"""

N = None


@pytest.fixture(scope="module")
def golden_csv():
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_CSV)
    return path


@pytest.fixture(scope="module")
def raw(spark, golden_csv):
    return storage.csv_scan(spark, golden_csv).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_events(raw).cache()


def _rows(df, *cols):
    def key(r):
        return tuple((v is None, v) for v in r)

    return sorted((tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()), key=key)


def _date(s):
    import datetime

    return None if s is None else datetime.date.fromisoformat(s)


def test_audit_and_nulls(raw, clean):
    a = quality.cleaning_audit(raw).first()
    assert (a.raw_rows, a.clean_rows, a.removed_rows) == (28, 19, 9)
    nulls = {r.column_name: r.null_count for r in quality.null_profile(raw).collect()}
    assert [nulls[c] for c in raw.columns] == [1, 1, 1, 0, 3, 1, 1, 1, 1]


def test_user_daily(clean):
    got = _rows(summaries.user_daily(clean))
    assert got == sorted([
        (1, _date("2019-10-01"), 7, 1, 5, 1, 1, 500.0),
        (2, _date("2019-10-02"), 5, 1, 5, 0, 0, 499.99),
        (3, _date("2019-10-02"), 3, 1, 3, 0, 0, 7.01),
        (4, _date("2019-11-01"), 1, 1, 1, 0, 0, 2.01),
        (5, _date("2019-10-31"), 1, 1, 0, 0, 1, 0.0),
        (6, _date("2019-10-01"), 1, 1, 0, 0, 0, 0.0),
        (7, None, 1, 1, 0, 0, 1, 0.0),
    ], key=lambda r: tuple((v is None, v) for v in r))


def test_product_daily(clean):
    got = _rows(summaries.product_daily(clean))
    want = [
        (10, None, "acme", "tech.phone", 1, 0, 0, 0.0, 100.0),
        (10, _date("2019-10-01"), "acme", "tech.phone", 1, 1, 5, 500.0, 95.0),
        (10, _date("2019-10-31"), "acme", "tech.phone", 1, 0, 0, 0.0, 90.0),
        (20, _date("2019-10-02"), "zenith", "home.lamp", 0, 0, 5, 499.99, 100.0),
        (30, _date("2019-10-02"), None, None, 0, 0, 1, 5.0, 5.0),
        (30, _date("2019-10-02"), "bolt", None, 0, 0, 2, 2.01, 1.01),
        (40, _date("2019-11-01"), "core", "toys.ball", 0, 0, 1, 2.01, 2.01),
    ]
    assert got == sorted(want, key=lambda r: tuple((v is None, v) for v in r))


def test_monthly_summary(clean):
    got = [tuple(r) for r in summaries.monthly_summary(clean).collect()]
    assert got == [
        (N, N, 1, 1, 1, 0, 0.0, 0.0),
        (2019, 10, 17, 5, 3, 13, 1007.0, 650.0),
        (2019, 11, 1, 1, 1, 1, 2.01, N),
    ]


def test_funnel(clean):
    assert _rows(reports.user_funnel(clean)) == [
        (1, 1, 1, 5), (2, 0, 0, 5), (3, 0, 0, 3), (4, 0, 0, 1), (5, 1, 0, 0), (6, 0, 0, 0), (7, 1, 0, 0)
    ]
    assert tuple(reports.funnel_conversion(clean).first()) == (7, 3, 1, 4, 42.9, 14.3, 57.1, 33.33, 400.0)


def test_brands_hours_value(clean):
    assert [tuple(r) for r in reports.brand_sales(clean).collect()] == [
        ("acme", 5, 500.0, 100.0, 1),
        ("zenith", 5, 499.99, 100.0, 1),
        ("bolt", 2, 2.01, 1.01, 1),
        ("core", 1, 2.01, 2.01, 1),
    ]
    assert [r.brand for r in reports.top_brands(clean, 3).collect()] == ["acme", "zenith", "bolt"]
    assert [tuple(r) for r in reports.hourly_activity(clean).collect()] == [
        (N, 1, 1, 0), (0, 1, 1, 1), (9, 8, 2, 5), (16, 8, 2, 8), (23, 1, 1, 0)
    ]
    assert _rows(reports.user_value(clean)) == [
        (1, 5, 500.0, 100.0), (2, 5, 499.99, 100.0), (3, 3, 7.01, 2.34), (4, 1, 2.01, 2.01)
    ]
    assert tuple(reports.value_tiers(clean).first()) == (1, 1, 1, 1)


def test_survivor_and_calendar(clean):
    five = clean.filter(F.col("user_id") == 5).first()
    assert (five.price, five.user_session, five.event_month, five.event_hour) == (90.0, "s5", 10, 23)


def test_calendar_is_utc_in_any_session_zone(spark, raw):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        five = cleaning.clean_events(raw).filter(F.col("user_id") == 5).first()
        assert (five.event_date.isoformat(), five.event_hour) == ("2019-10-31", 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_non_finite_prices_are_dropped_but_not_null(spark):
    from shoplake.schema import RAW_SCHEMA
    import datetime

    t = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(t, "view", 1, 1, None, None, float("nan"), 1, None), (t, "cart", 1, 1, None, None, float("inf"), 1, None)],
        RAW_SCHEMA,
    )
    assert cleaning.clean_events(df).count() == 0
    nulls = {r.column_name: r.null_count for r in quality.null_profile(df).collect()}
    assert nulls["price"] == 0


def test_empty_input(spark, raw):
    empty = cleaning.clean_events(raw.limit(0))
    assert summaries.user_daily(empty).count() == 0
    assert tuple(reports.funnel_conversion(empty).first()) == (0, 0, 0, 0, N, N, N, N, N)
    assert tuple(reports.value_tiers(empty).first()) == (0, 0, 0, 0)


def test_csv_header_order_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="reordered-")
    path = os.path.join(folder, "events.csv")
    header = "event_type,event_time,product_id,category_id,category_code,brand,price,user_id,user_session"
    with open(path, "w") as f:
        f.write(header + "\nview,2019-10-01 09:00:00 UTC,10,1,tech.phone,acme,100.00,1,s1\n")
    with pytest.raises(Exception):
        storage.csv_scan(spark, path).collect()
    inferred = storage.csv_scan(spark, path, infer=True).first()
    assert inferred.event_type == "view" and inferred.product_id == 10


def test_parquet_round_trip(spark, clean):
    path = tempfile.mkdtemp(prefix="roundtrip-") + "/t"
    storage.parquet_sink(clean, path)
    back = storage.parquet_scan(spark, path)
    assert back.dtypes == clean.dtypes and _rows(back) == _rows(clean)
    part = tempfile.mkdtemp(prefix="roundtrip-") + "/p"
    storage.partitioned_sink(clean, part)
    back = storage.partitioned_scan(spark, part)
    assert back.columns == clean.columns and _rows(back) == _rows(clean)
