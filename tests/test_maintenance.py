"""Jobs that change a stored warehouse: results, reruns after a stop, untouched files."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from shoplake import catalog
from shoplake.plans import layers, maintenance
from shoplake.sources import storage, tables
from shoplake.sources.workspace import new_work_dir
from tests.compare import assert_matches_sql, rows_of_spark

TABLES = [*maintenance.WAREHOUSE_TABLES, *layers.FIGURE_TABLES]


def contents(spark, root, names=TABLES):
    return {t: rows_of_spark(spark.read.parquet(layers.table_location(root, *t))) for t in names}


def files(root):
    return set(glob.glob(layers.table_location(root, *layers.CLEAN_TABLE).removeprefix("file:") + "/*/*/*.parquet"))


def built(spark, raw):
    root = new_work_dir(spark, "test-maintenance")
    layers.build_layers(spark, raw, root)
    return root


@pytest.mark.parametrize(
    ("query", "sql"),
    [(catalog.refresh_warehouse, maintenance.REFRESH_WAREHOUSE_SQL), (catalog.purge_accounts, maintenance.PURGE_ACCOUNTS_SQL)],
    ids=["refresh_warehouse", "purge_accounts"],
)
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sql, sf_small)


def test_stored_figures_match_reference_sql(spark, sf_small):
    root = built(spark, tables.shop_events(spark, sf_small))
    assert_matches_sql(layers.read_figures(spark, root), layers.LAYER_FIGURES_SQL, sf_small)


def stop_after(monkeypatch, writes):
    """The write with this number leaves its table empty and fails."""
    done, sink = [], storage.parquet_sink

    def failing(df, path):
        done.append(path)
        if len(done) == writes:
            if "staging" not in path:
                sink(df.limit(0), path)
            raise RuntimeError("made-up failure for the test")
        sink(df, path)

    monkeypatch.setattr(storage, "parquet_sink", failing)


def test_a_stopped_refresh_can_run_again(spark, sf_small, monkeypatch):
    raw = tables.shop_events(spark, sf_small)
    sources = tables.event_arrivals(spark, sf_small), tables.feed_lines(spark, sf_small)
    names = [*TABLES, maintenance.QUARANTINE]
    whole = built(spark, raw)
    maintenance.refresh_warehouse(spark, whole, *sources, new_work_dir(spark, "staging"))
    expected = contents(spark, whole, names)
    root, staging = built(spark, raw), new_work_dir(spark, "staging")
    for writes in (4, 10):  # a summary, then a report
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
            stop_after(patch, writes)
            maintenance.refresh_warehouse(spark, root, *sources, staging)
    maintenance.refresh_warehouse(spark, root, *sources, staging)
    assert contents(spark, root, names) == expected
    # The same input once more changes nothing.
    maintenance.refresh_warehouse(spark, root, *sources, new_work_dir(spark, "staging"))
    assert contents(spark, root, names) == expected


def test_purge_equals_a_build_without_the_accounts(spark, sf_small, monkeypatch):
    raw = tables.shop_events(spark, sf_small)
    december = "event_time >= timestamp'2023-12-01 00:00:00 UTC'"
    late = raw.filter(december).select("user_id").subtract(raw.filter(f"event_time IS NULL OR NOT {december}").select("user_id"))
    late = spark.createDataFrame(late.filter("user_id is not null").orderBy("user_id").limit(3).collect(), "user_id long")
    root, staging = built(spark, raw), new_work_dir(spark, "staging")
    before = files(root)
    for writes in (5, 9):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
            stop_after(patch, writes)
            maintenance.purge_accounts(spark, root, late, staging)
    maintenance.purge_accounts(spark, root, late, staging)
    left = built(spark, raw.join(late, "user_id", "left_anti").select(raw.columns))
    assert contents(spark, root) == contents(spark, left)
    kept = before & files(root)
    assert kept and {f for f in before if "event_month=12" not in f} == kept


def test_purge_of_all_rows_of_a_month(spark, sf_small):
    raw = tables.shop_events(spark, sf_small)
    november = "event_time >= timestamp'2023-11-01 00:00:00 UTC' AND event_time < timestamp'2023-12-01 00:00:00 UTC'"
    raw = raw.selectExpr("* EXCEPT (user_id)", f"CASE WHEN {november} THEN 1 ELSE user_id END AS user_id")
    root = built(spark, raw)
    report = maintenance.purge_accounts(
        spark, root, spark.createDataFrame([(1,), (None,)], "user_id long"), new_work_dir(spark, "staging")
    )
    rows = {r.table_name: r for r in report.collect()}
    assert rows["monthly_summary"].rows_before - rows["monthly_summary"].rows_after == 1
    assert contents(spark, root) == contents(spark, built(spark, raw.filter("user_id is null OR user_id <> 1")))


def test_a_partitioned_table_has_few_files_and_splits_a_large_month(spark):
    rows = spark.range(0, 200_000, 1, 60).selectExpr("id", "uuid() AS text", "2023 AS event_year", "int(id % 3) AS event_month")
    count = lambda path: len(glob.glob(path.removeprefix("file:") + "/*/*/*.parquet"))
    path = new_work_dir(spark, "test-files")
    storage.partitioned_sink(rows, f"{path}/few")
    assert count(f"{path}/few") <= 6
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        storage.partitioned_sink(rows, f"{path}/split")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert 6 < count(f"{path}/split") < 60
