"""Data-quality profiles and cleaning, checked against DuckDB and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake import catalog
from shoplake.operators import cleaning, quality
from shoplake.sources import tables
from tests.compare import assert_matches_sql

CASES = [
    (catalog.clean_events, cleaning.CLEAN_EVENTS_SQL),
    (catalog.table_profile, quality.TABLE_PROFILE_SQL),
    (catalog.raw_null_profile, quality.RAW_NULL_PROFILE_SQL),
    (catalog.cleaning_audit, quality.CLEANING_AUDIT_SQL),
    (catalog.rejected_row_reasons, quality.REJECTED_ROW_REASONS_SQL),
    (catalog.duplicate_conflicts, quality.DUPLICATE_CONFLICTS_SQL),
    (catalog.late_file_rows, quality.LATE_FILE_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sql, sf_small)


def test_clean_is_idempotent(spark, sf_small):
    clean = catalog.clean_events(spark, sf_small)
    again = cleaning.clean_events(clean)
    assert clean.exceptAll(again).count() == 0
    assert again.exceptAll(clean).count() == 0


def test_narrow_clean_rows_keep_the_survivors_session(spark, sf_small):
    raw = tables.shop_events(spark, sf_small)
    narrow = cleaning.clean_event_sessions(raw.unionByName(raw.withColumn("user_session", F.reverse("user_session"))))
    full = cleaning.clean_events(raw.unionByName(raw.withColumn("user_session", F.reverse("user_session"))))
    assert narrow.exceptAll(full.select(*narrow.columns)).count() == 0 and narrow.count() == full.count()


def test_reasons_add_up_to_audit(spark, sf_small):
    raw = tables.shop_events(spark, sf_small)
    audit = quality.cleaning_audit(raw).first()
    reasons = quality.rejected_row_reasons(raw).collect()
    assert sum(r.row_count for r in reasons) == audit.removed_rows
    assert audit.clean_rows == catalog.clean_events(spark, sf_small).count()


def test_empty_input_gives_zero_rows(spark, sf_small):
    raw = tables.shop_events(spark, sf_small).limit(0)
    audit = quality.cleaning_audit(raw).first()
    assert (audit.raw_rows, audit.clean_rows, audit.removed_rows) == (0, 0, 0)
    profile = quality.null_profile(raw).collect()
    assert len(profile) == 10 and all(r.null_count == 0 and r.null_pct is None for r in profile)
    assert {r.row_count for r in quality.table_profile(raw).collect()} == {0}


def test_only_repeated_keys_reach_the_distinct_counts(spark):
    schema = "user_id long, product_id long, event_time timestamp, event_type string, price double, " \
             "user_session string, brand string, category_code string, category_id long"
    single = [(u, 1, None, "view", 1.0, "s", None, None, 1) for u in range(10, 500)]
    copies = [(1, 1, None, "view", 1.0, None, "b", None, 1), (1, 1, None, "view", 2.0, "s", "b", None, 1)]
    same = [(2, 1, None, "cart", 1.0, None, None, None, None)] * 3
    result = quality.duplicate_conflicts(spark.createDataFrame(single + copies + same, schema))
    assert sorted(tuple(r) for r in result.select("user_id", "row_count", "distinct_prices", "distinct_sessions",
                                                  "conflicting").collect()) == [(1, 2, 2, 1, True), (2, 3, 1, 0, False)]
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Expand")[1]
