"""CSV files with line breaks in quoted fields, read in parts of any size."""

from __future__ import annotations

import pytest

from shoplake.schema import EVENT_COLUMNS, RAW_SCHEMA
from shoplake.sources import storage
from shoplake.sources.csv_records import ends_inside
from shoplake.sources.workspace import new_work_dir
from tests.compare import rows_of_spark

# Made up for the test: breaks, doubled and stray quotes, empty fields and lines.
TEXTS = ['plain', '"a,b"', '"two\nlines"', '"\n\n"', 'stray " quote', '"say ""hi""\n"""', '""', '', '"x"y', '"long\n' + "text\n" * 30 + '"']


def write(spark, newline: str) -> str:
    lines = [",".join(EVENT_COLUMNS)]
    for i in range(60):
        t = TEXTS[i % len(TEXTS)]
        lines.append(f"2023-10-01T01:02:03.456789Z,view,{i},,{t},{TEXTS[i * 7 % len(TEXTS)]},1.5,7,{t}")
        lines += [""] * (i % 9 == 0)
    folder = new_work_dir(spark, "test-csv-records")
    text = "\n".join(lines).replace("\n", newline)
    # The text writer ends the file with one more line break.
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    return folder


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("size", ["50", "333", "128m"])
def test_parts_give_the_rows_of_the_whole_file(spark, newline, size):
    folder = write(spark, newline)
    whole = spark.read.schema(RAW_SCHEMA).options(header=True, escape='"', multiLine=True).csv(folder)
    expected = rows_of_spark(whole, 17)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        loaded = storage.csv_scan(spark, folder, multi_line=True)
        assert rows_of_spark(loaded, 17) == expected
        if size == "50":
            assert loaded.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_a_quote_that_begins_a_field_opens_one():
    assert ends_inside('a,"b', False) and ends_inside('"a"",b', False) and ends_inside("no quote", True)
    assert not ends_inside('a"b,c', False) and not ends_inside('"a"","b', False) and not ends_inside('b",c', True)
