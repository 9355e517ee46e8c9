"""Landing delivered CSV lines: reference SQL, laws and hand-made edge cases."""

from __future__ import annotations

import pytest

from shoplake import catalog


def test_file_law(spark, sf_small):
    for r in catalog.feed_file_report(spark, sf_small).collect():
        assert r.loaded_rows + r.quarantined_lines == r.total_lines - 1


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i, text) for i, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
