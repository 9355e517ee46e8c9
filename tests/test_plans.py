"""Layered build jobs: table contents, resumption after a failure, storage layout."""

from __future__ import annotations

import os

import pytest

from shoplake import catalog
from shoplake.operators import cleaning
from shoplake.plans import checks, layers
from shoplake.sources import storage, tables
from shoplake.sources.workspace import new_work_dir
from tests.compare import assert_matches_sql, rows_of_spark


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path

CASES = [
    (catalog.build_layers, layers.BUILD_LAYERS_SQL),
    (catalog.build_summaries, layers.BUILD_SUMMARIES_SQL),
    (catalog.build_reports, layers.BUILD_REPORTS_SQL),
    (catalog.read_clean_month, layers.READ_CLEAN_MONTH_SQL),
    (catalog.layer_consistency_check, checks.LAYER_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sql, sf_small)


def test_stored_tables_equal_operators(spark, sf_small):
    raw = tables.shop_events(spark, sf_small)
    root = new_work_dir(spark, "test-layers")
    layers.build_layers(spark, raw, root).collect()
    clean = cleaning.clean_events(raw)
    stored = storage.partitioned_scan(spark, layers.table_location(root, *layers.CLEAN_TABLE))
    assert stored.columns == clean.columns
    assert rows_of_spark(stored) == rows_of_spark(clean)
    months = sorted(os.listdir(local(layers.table_location(root, *layers.CLEAN_TABLE))))
    assert "event_year=__HIVE_DEFAULT_PARTITION__" in months and "event_year=2023" in months
    daily = storage.parquet_scan(spark, layers.table_location(root, "dws", "user_daily_behavior"))
    assert rows_of_spark(daily) == rows_of_spark(catalog.user_daily(spark, sf_small))


def test_failure_stops_and_resume_rebuilds(spark, sf_small, monkeypatch):
    raw = tables.shop_events(spark, sf_small)
    root = new_work_dir(spark, "test-resume")
    original = layers.SUMMARY_BUILDERS["product_daily_sales"]

    def broken(clean):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(layers.SUMMARY_BUILDERS, "product_daily_sales", broken)
    with pytest.raises(layers.LayerBuildError) as info:
        layers.build_layers(spark, raw, root)
    assert info.value.table == "product_daily_sales"
    assert [t for _, t, _ in info.value.built] == ["user_behavior", "user_behavior_clean", "user_daily_behavior"]
    assert not os.path.exists(local(layers.table_location(root, "dws", "monthly_summary")))
    assert not os.path.exists(local(layers.table_location(root, "ads", "brand_sales")))

    monkeypatch.setitem(layers.SUMMARY_BUILDERS, "product_daily_sales", original)
    resumed = {(r.layer, r.table_name): r.row_count for r in layers.build_layers(spark, raw, root, resume=True).collect()}
    fresh = {(r.layer, r.table_name): r.row_count
             for r in layers.build_layers(spark, raw, new_work_dir(spark, "test-fresh")).collect()}
    assert resumed == fresh and len(fresh) == 7


def test_resume_ignores_tables_of_an_older_build(spark, sf_small, monkeypatch):
    raw = tables.shop_events(spark, sf_small)
    root = new_work_dir(spark, "test-older-build")
    layers.build_layers(spark, raw.filter("user_id % 2 = 0"), root)
    original = layers.SUMMARY_BUILDERS["product_daily_sales"]

    def broken(clean):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(layers.SUMMARY_BUILDERS, "product_daily_sales", broken)
    with pytest.raises(layers.LayerBuildError):
        layers.build_layers(spark, raw, root)
    monkeypatch.setitem(layers.SUMMARY_BUILDERS, "product_daily_sales", original)
    assert_matches_sql(layers.build_layers(spark, raw, root, resume=True), layers.BUILD_LAYERS_SQL, sf_small)
    for table in ("product_daily_sales", "monthly_summary"):
        stored = storage.parquet_scan(spark, layers.table_location(root, "dws", table))
        fresh = layers.SUMMARY_BUILDERS[table](cleaning.clean_events(raw))
        assert rows_of_spark(stored) == rows_of_spark(fresh)


def test_reloaded_month_without_rows_ends_empty(spark, sf_small):
    from shoplake.plans import incremental

    raw = tables.shop_events(spark, sf_small)
    root = new_work_dir(spark, "test-empty-month")
    clean, summary = f"{root}/clean", f"{root}/summary"
    layers.write_clean(spark, raw, clean)
    incremental.write_monthly_summary(storage.partitioned_scan(spark, clean), summary)
    before = {(r.event_year, r.event_month) for r in incremental.read_monthly_summary(spark, summary).collect()}
    left = raw.filter("event_time < timestamp'2023-11-01 00:00:00 UTC' or event_time >= timestamp'2023-12-01 00:00:00 UTC'")
    incremental.reload_months(spark, left, clean, [(2023, 11)])
    incremental.refresh_monthly_summary(spark, clean, summary, [(2023, 11)])
    after = {(r.event_year, r.event_month) for r in incremental.read_monthly_summary(spark, summary).collect()}
    assert before - after == {(2023, 11)} and after < before
    assert storage.read_clean_month(spark, clean, 2023, 11).isEmpty()


def test_month_reload_pushes_a_time_range_to_the_scan(spark, sf_small):
    from shoplake.plans import incremental

    rows = tables.shop_events(spark, sf_small).filter(incremental._in_months([(2023, 12)]))
    plan = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(event_time," in pushed and "LessThan(event_time," in pushed


def test_month_read_prunes_partitions(spark, sf_small):
    df = catalog.read_clean_month(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_year" in plan
    assert {(r.event_year, r.event_month) for r in df.select("event_year", "event_month").distinct().collect()} == {(2023, 11)}


def test_static_overwrite_replaces_whole_table(spark, sf_small):
    clean = catalog.clean_events(spark, sf_small)
    path = new_work_dir(spark, "test-overwrite") + "/clean"
    storage.partitioned_sink(clean.filter("event_month = 10"), path)
    storage.partitioned_sink(clean.filter("event_month = 11"), path)
    months = {r.event_month for r in storage.partitioned_scan(spark, path).select("event_month").distinct().collect()}
    assert months == {11}


def test_a_damaged_summary_fails_the_checks(spark, sf_small):
    root = new_work_dir(spark, "test-damaged")
    layers.build_layers(spark, tables.shop_events(spark, sf_small), root)
    path = layers.table_location(root, "dws", "monthly_summary")
    months = spark.read.parquet(path).orderBy("event_year", "event_month").collect()
    storage.parquet_sink(spark.createDataFrame(months[1:], spark.read.parquet(path).schema), path)
    with pytest.raises(checks.ConsistencyError, match="monthly_events"):
        layers.check_layers(spark, root)
