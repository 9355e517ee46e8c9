"""Physical plans: filters reach the Parquet scan, deduplication limits
copies before its shuffle, one-row figures scan once, and no query runs a
row-at-a-time Python function."""

from __future__ import annotations

import pytest

from shoplake import catalog
from shoplake.operators import graph

BATCH_QUERIES = [
    "clean_events", "raw_null_profile", "cleaning_audit", "user_daily", "product_daily", "monthly_summary",
    "funnel_conversion", "brand_sales", "top_brands", "hourly_activity", "value_tiers", "session_summary",
    "inactivity_sessions", "product_price_history", "active_users_rolling", "category_rollup",
    "brand_month_cube", "land_raw_events", "price_outliers", "co_purchase_pairs",
]


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_functions(spark, sf_small, name):
    plan = plan_of(getattr(catalog, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(catalog.clean_events(spark, sf_small))
    for pushed in ("IsNotNull(user_id)", "IsNotNull(product_id)", "GreaterThan(price,0.0)", "In(event_type"):
        assert pushed in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_brand_sales_prunes_columns_and_filters_purchases(spark, sf_small):
    plan = plan_of(catalog.brand_sales(spark, sf_small))
    assert "EqualTo(event_type,purchase)" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["raw_null_profile", "funnel_conversion", "value_tiers", "table_profile"])
def test_one_row_figures_scan_once(spark, sf_small, name):
    plan = plan_of(getattr(catalog, name)(spark, sf_small))
    assert plan.count("FileScan parquet") == 1


def test_top_brands_is_a_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_of(catalog.top_brands(spark, sf_small))


@pytest.mark.parametrize("name", ["product_transitions", "product_attribute_history"])
def test_previous_rows_shuffle_the_events_once(spark, sf_small, name):
    df = getattr(catalog, name)(spark, sf_small)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_session_queries_shuffle_no_attributes(spark, sf_small):
    for query in (catalog.session_summary, catalog.product_transitions):
        assert "category_code" not in plan_of(query(spark, sf_small))


def test_pagerank_iterations_leave_edges_in_place(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        shares = graph._dealt_out(spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, share double"), "src")
        ranks = spark.createDataFrame([(1, False, 0.5), (2, False, 0.5)], "node long, sink boolean, rank double")
        plan = plan_of(graph._next_ranks(ranks, shares, 2, 0.85)).split("InMemoryRelation")[0]
    finally:
        spark.conf.set(threshold, before)
    # The line above the stored edges on the way up to the join is no shuffle.
    above = plan[: plan.index("InMemoryTableScan")].splitlines()
    assert "SortMergeJoin" in plan and "Exchange" not in "".join(above[-3:])


def test_pagerank_computes_its_edges_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 1.0)], "src long, dst long, weight double")
    assert graph.pagerank(edges.mapInArrow(counted, edges.schema)).count() == 3
    assert rows.value == 3
