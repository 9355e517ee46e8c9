"""Order-insensitive comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("shop_events", "event_arrivals", "feed_lines")


def _cell(v, digits: int):
    if v is None or v is pd.NaT:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("null",)
    if isinstance(v, (bool,)):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("num", round(float(v), digits))
    if isinstance(v, float):
        return ("num", round(v, digits))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("ts", datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_cell(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return ("list", tuple(_cell(x, digits) for x in v.tolist()))
    return ("str", str(v))


def rows_of_spark(df, digits: int = 6) -> list:
    return sorted(
        (tuple(_cell(v, digits) for v in r) for r in df.collect()), key=repr
    )


def rows_of_duckdb(sql: str, source_dir: str, digits: int = 6) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    out = [tuple(_cell(v, digits) for v in r) for r in res.fetchall()]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, source_dir: str, digits: int = 6) -> None:
    got = Counter(rows_of_spark(df, digits))
    want = Counter(rows_of_duckdb(sql, source_dir, digits))
    missing, extra = list((want - got).elements()), list((got - want).elements())
    assert not missing and not extra, (
        f"rows: got {got.total()}, want {want.total()}; "
        f"missing {missing[:3]}; unexpected {extra[:3]}"
    )
