"""Stored events mostly stay where they are: cleaning moves only possible copies,
and jobs on the stored warehouse deal out only rows that are new or replaced."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shoplake import catalog
from shoplake.operators import cleaning, funnels, history
from shoplake.operators.key_bits import rows_with_keys, rows_without_keys
from shoplake.plans import incremental, layers, maintenance
from shoplake.schema import ARRIVAL_SCHEMA, RAW_SCHEMA
from shoplake.sources import storage
from shoplake.sources.workspace import new_work_dir
from tests.compare import rows_of_spark
from tests.test_plan_shapes import plan_of

START = datetime(2023, 10, 30, tzinfo=timezone.utc)


def event(i, price=5.0, session="s", kind="view", time=True):
    when = START + timedelta(minutes=7 * i) if time else None
    return (when, kind, i % 40, 1, "a.b", "x", price, i // 3, session)


@pytest.fixture(scope="module")
def raw(spark):
    """800 made-up events, some of them delivered again at another price or without a time."""
    rows = [event(i, kind=("view", "cart", "purchase")[i % 3]) for i in range(800)]
    rows += [event(i, 4.0, "t", ("view", "cart", "purchase")[i % 3]) for i in range(0, 800, 100)]
    rows += [event(i, p, time=False) for i in (1, 2) for p in (3.0, 2.0)] + [event(5, -1.0), event(6, float("nan"))]
    path = new_work_dir(spark, "test-raw")
    spark.createDataFrame(rows, RAW_SCHEMA).withColumn("source_file", F.lit("a.csv")).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def dealt(monkeypatch):
    """The numbers of rows that writes deal out anew."""
    counts, regrouped = [], storage.regrouped

    def counting(df, by):
        counts.append(df.count())
        return regrouped(df, by)

    monkeypatch.setattr(storage, "regrouped", counting)
    return counts


def test_cleaning_moves_only_copies(spark, raw):
    parts = raw.repartition(4, F.col("user_id")).withColumn("brand", F.spark_partition_id().cast("string"))
    clean = cleaning.clean_stored_events(parts)
    assert rows_of_spark(clean) == rows_of_spark(cleaning.clean_events(parts))
    per_task = clean.groupBy(F.spark_partition_id()).agg(F.count_distinct("brand").alias("n"), F.count("*").alias("rows"))
    assert sum(r.rows for r in per_task.collect() if r.n == 1) >= 780


def test_cleaning_when_every_row_has_copies(raw):
    twice = raw.unionByName(raw)
    assert rows_of_spark(cleaning.clean_stored_events(twice)) == rows_of_spark(cleaning.clean_events(raw))


def test_rows_with_and_without_keys(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, None), (3, 4), (3, 4)], "a int, b int")
    keys = spark.createDataFrame([(1, None), (3, 4), (3, 4), (9, 9)], "a int, b int")
    assert rows_of_spark(rows_with_keys(df, keys, ["a", "b"])) == rows_of_spark(df.filter("b = 4 or a = 1 and b is null"))
    stay, moved = rows_without_keys(df, keys, ["a", "b"])
    assert rows_of_spark(stay.unionByName(moved)) == rows_of_spark(df.filter("b = 2 or a is null"))


def test_stored_events_are_cleaned_in_place(spark, sf_small):
    for query in (catalog.price_elasticity, catalog.session_summary):
        assert "_bits" in query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()


def test_builds_deal_out_no_rows(spark, raw, dealt):
    layers.build_layers(spark, raw, new_work_dir(spark, "test-build"))
    assert sum(dealt) == 0


def test_stored_summaries_deal_out_no_rows(spark, sf_small, dealt):
    catalog.build_summaries(spark, sf_small).collect()
    assert sum(dealt) == 0


def test_stored_checks_deal_out_no_rows(spark, sf_small, dealt):
    assert catalog.layer_consistency_check(spark, sf_small).filter("passed").count() == 10
    assert sum(dealt) == 0


def test_month_reloads_deal_out_no_rows(spark, raw, dealt):
    table = new_work_dir(spark, "test-reload") + "/clean"
    layers.write_clean(spark, raw.filter("event_time < '2023-11-01' or event_time is null"), table)
    incremental.reload_months(spark, raw, table, [(2023, 11)])
    assert rows_of_spark(storage.partitioned_scan(spark, table)) == rows_of_spark(cleaning.clean_events(raw))
    assert sum(dealt) == 0


def test_a_merge_deals_out_new_rows_only(spark, raw, dealt):
    table = new_work_dir(spark, "test-merge") + "/clean"
    layers.write_clean(spark, raw, table)
    incoming = spark.createDataFrame([event(3, 9.0), event(900)], RAW_SCHEMA)
    expected = rows_of_spark(cleaning.clean_events(raw.filter("not (user_id = 1 and product_id = 3)").select(
        *RAW_SCHEMA.names).unionByName(incoming)))
    incremental.merge_into_clean(spark, incoming, table, new_work_dir(spark, "test-merge-staging"))
    assert rows_of_spark(storage.partitioned_scan(spark, table)) == expected
    assert 2 <= sum(dealt) <= 10


def test_a_removal_deals_out_no_rows(spark, raw, dealt):
    root = new_work_dir(spark, "test-purge")
    layers.build_layers(spark, raw, root)
    accounts = spark.createDataFrame([(1,), (7,)], "user_id long")
    maintenance.purge_accounts(spark, root, accounts, new_work_dir(spark, "test-purge-staging"))
    assert sum(dealt) == 0


def test_corrections_deal_out_new_rows_only(spark, raw, dealt):
    root = new_work_dir(spark, "test-corrections")
    layers.build_layers(spark, raw, root)
    incoming = spark.createDataFrame([event(3, 9.0), event(900)], RAW_SCHEMA)
    changes = maintenance.apply_corrections(spark, root, incoming, new_work_dir(spark, "test-corrections-staging"))
    assert changes["product_daily_sales"].filter("change = 1").count() == 2
    assert sum(dealt) <= 10


def test_a_refresh_deals_out_new_rows_only(spark, raw, dealt):
    root = new_work_dir(spark, "test-refresh")
    layers.build_layers(spark, raw, root)
    arrivals = spark.createDataFrame([(i, START, *event(i, 9.0)) for i in (3, 900)], ARRIVAL_SCHEMA)
    lines = spark.createDataFrame([("new.csv", 1, ",".join(RAW_SCHEMA.names))], "file_name string, line_no long, line string")
    maintenance.refresh_warehouse(spark, root, arrivals, lines, new_work_dir(spark, "test-refresh-staging"))
    clean = storage.partitioned_scan(spark, layers.table_location(root, *layers.CLEAN_TABLE))
    assert clean.filter("price = 9.0").count() == 2
    assert 2 <= sum(dealt) <= 20


def test_abandoned_carts_need_no_views(spark, sf_small):
    assert "In(event_type, [cart,purchase,remove_from_cart])" in plan_of(catalog.cart_abandonment(spark, sf_small))
    clean = catalog.clean_shop_event_keys(spark, sf_small)
    assert funnels.cart_abandonment(clean).count() == clean.filter(
        "event_type = 'cart' and event_time is not null").select("user_id", "product_id").distinct().count()


def test_only_changing_products_are_put_in_order(spark, monkeypatch):
    rows = [(START + timedelta(minutes=i), p, "x" if p < 9 or i % 3 else None, "a.b", 1) for i in range(6) for p in range(10)]
    clean = spark.createDataFrame(rows, "event_time timestamp, product_id long, brand string, category_code string, category_id long")
    ordered, runs = [], history._runs

    def counting(timed, *args):
        ordered.append(timed.count())
        return runs(timed, *args)

    monkeypatch.setattr(history, "_runs", counting)
    versions = history.product_attribute_history(clean).groupBy("product_id").agg(F.count("*").alias("n"), F.count_if("is_current").alias("now"))
    assert {r.product_id: (r.n, r.now) for r in versions.collect()} == {p: (4 if p == 9 else 1, 1) for p in range(10)}
    assert ordered == [6]
