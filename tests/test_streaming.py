"""Stream jobs: results over many micro-batches and restarts equal the batch
answers, and nothing is lost or repeated."""

from __future__ import annotations

import datetime

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from shoplake import catalog
from shoplake.schema import ARRIVAL_SCHEMA
from shoplake.sources import storage, tables
from shoplake.sources.workspace import new_work_dir
from shoplake.streaming import arrivals, clean_table, windows
from tests.compare import assert_matches_sql

PIECES = 4


def _stage_pieces(spark, source_dir: str, root: str) -> list[str]:
    """Split the arrival table by offset into files, one folder per piece,
    so a test can deliver them to a stream one at a time."""
    table = tables.event_arrivals(spark, source_dir)
    ranked = table.withColumn("_piece", F.ntile(PIECES).over(Window.orderBy("stream_offset")))
    folders = []
    for i in range(1, PIECES + 1):
        folder = f"{root}/pieces/{i}"
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


@pytest.fixture(scope="module")
def pieces(spark, sf_small):
    root = new_work_dir(spark, "test-stream-pieces")
    return root, _stage_pieces(spark, sf_small, root)


def _deliver(spark, landing: str, folders: list[str]) -> None:
    """Copy piece folders into the landing folder as new files."""
    for folder in folders:
        name = folder.rsplit("/", 1)[-1]
        spark.read.parquet(folder).coalesce(1).write.mode("overwrite").parquet(f"{landing}/piece-{name}")


def test_arrival_lag_stats(spark, sf_small):
    assert_matches_sql(
        arrivals.arrival_lag_stats(tables.event_arrivals(spark, sf_small)),
        arrivals.ARRIVAL_LAG_STATS_SQL,
        sf_small,
    )


def test_stream_reads_a_file_and_a_folder_alike(spark, sf_small):
    root = new_work_dir(spark, "test-folder").removeprefix("file:")
    whole = tables.event_arrivals(spark, sf_small)
    whole.repartition(3).write.parquet(f"{root}/event_arrivals.parquet")
    for source in (sf_small, root):
        assert catalog.resume_stream_ingest(spark, source).count() == whole.count() > 0


def test_stopped_merge_loses_no_month(spark, sf_small):
    root = new_work_dir(spark, "test-stopped-merge")
    rows = tables.event_arrivals(spark, sf_small).select(*ARRIVAL_SCHEMA.fieldNames()[2:])
    clean_table.merge_into_clean(spark, rows, f"{root}/clean", f"{root}/staging")
    before = storage.partitioned_scan(spark, f"{root}/clean").count()
    # As a replacement leaves it that stopped after removing the old months.
    empty = storage.partitioned_scan(spark, f"{root}/clean").limit(0)
    storage.partitioned_sink(spark.createDataFrame([], empty.schema), f"{root}/clean")
    clean_table.merge_into_clean(spark, rows, f"{root}/clean", f"{root}/staging")
    assert storage.partitioned_scan(spark, f"{root}/clean").count() == before > 0


def test_late_rows_keep_large_ids_and_nan_prices(spark):
    """Made-up arrivals: the second is three hours behind the first."""
    hour = lambda h: datetime.datetime(2024, 1, 2, h)
    big = 2**62 + 1
    rows = [(1, hour(9), hour(9), "view", 1, None, None, None, 1.0, 1, "s"),
            (2, hour(9), hour(6), "view", big, None, None, None, float("nan"), None, None),
            (3, hour(9), hour(5), "view", None, big, None, None, None, big, None)]
    root = new_work_dir(spark, "test-late-odd")
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).write.parquet(f"{root}/in/event_arrivals.parquet")
    late = {r.stream_offset: r for r in catalog.stream_late_rows(spark, f"{root}/in").collect()}
    assert late.keys() == {2, 3} and (late[2].product_id, late[3].category_id, late[3].user_id) == (big, big, big)
    assert late[2].price != late[2].price and late[3].price is None and late[3].product_id is None
