"""Row-to-row operators within an ordered key (previous row, latest flagged
row) that stay balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
for a crawler account or a best-selling product that task would hold a
third of the data.  Here each key's rows are cut into time buckets (an
hour by default).  Windows run per (key, bucket), and what crosses a bucket
edge comes from a small table with one row per (key, bucket): its last row
or its latest flagged row, carried to the next buckets by a window over
buckets only.  Both sides meet in an equi-join on (key, bucket).

Keys must not be NULL.  The bucket must never decrease along the order,
which holds when it is a floor of the leading order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_hour_number

_B, _O = "_seq_bucket", "_seq_order"


def hour_bucket(ts: str = "event_time") -> Column:
    return utc_hour_number(ts)


def order_key(*cols: str, nulls_last: bool = True) -> Column:
    """A struct that sorts like the columns ascending, with NULLs last."""
    parts = []
    for c in cols:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"{c}_missing"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def _prepared(df: DataFrame, order: Column, bucket: Column) -> DataFrame:
    # The later join on the bucket drops NULL buckets.  Said here, it is said for
    # both its sides, so that Spark finds them equal and shuffles ``df`` once.
    return df.withColumns({_B: bucket, _O: order}).filter(F.col(_B).isNotNull())


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    bucket: Column,
    carry: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add ``name``: a struct of ``carry`` from the row just before this one
    in ``order`` within ``keys`` (NULL for a key's first row)."""
    base = _prepared(df, order, bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    within = Window.partitionBy(*keys, _B).orderBy(_O)
    inner = base.withColumn("_seq_in", F.lag(payload).over(within))
    edges = base.groupBy(*keys, _B).agg(F.max_by(payload, F.col(_O)).alias("_seq_last"))
    across = Window.partitionBy(*keys).orderBy(_B)
    edges = edges.select(*keys, _B, F.lag("_seq_last").over(across).alias("_seq_cross"))
    return (
        inner.join(edges, [*keys, _B])
        .withColumn(name, F.coalesce("_seq_in", "_seq_cross"))
        .drop("_seq_in", "_seq_cross", _B, _O)
    )


def with_latest_flagged(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    bucket: Column,
    flag: Column,
    carry: Sequence[str],
    name: str = "latest",
) -> DataFrame:
    """Add ``name``: a struct of ``carry`` from the latest row at or before
    this one (in ``order`` within ``keys``) where ``flag`` holds; NULL when
    there is none."""
    base = _prepared(df, order, bucket).withColumn("_seq_flag", flag)
    marked = F.when(F.col("_seq_flag"), F.struct(F.col(_O).alias("o"), F.struct(*[F.col(c) for c in carry]).alias("v")))
    # A range frame includes rows tied in ``order``, so tied rows agree on
    # their latest flagged row however the sort placed them.
    running = Window.partitionBy(*keys, _B).orderBy(_O).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.withColumn("_seq_in", F.max(marked).over(running))
    edges = base.groupBy(*keys, _B).agg(F.max(marked).alias("_seq_last"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, _B, F.max("_seq_last").over(earlier).alias("_seq_cross"))
    return (
        inner.join(edges, [*keys, _B])
        .withColumn(name, F.coalesce(F.col("_seq_in"), F.col("_seq_cross")).getField("v"))
        .drop("_seq_in", "_seq_cross", "_seq_flag", _B, _O)
    )


def with_next_start(
    df: DataFrame, keys: Sequence[str], order: Column, bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the row just after this one within ``keys``
    (NULL for the last).  Used on tables with one row per interval."""
    base = _prepared(df, order, bucket)
    within = Window.partitionBy(*keys, _B).orderBy(_O)
    inner = base.withColumn("_seq_in", F.lead(value).over(within))
    edges = base.groupBy(*keys, _B).agg(F.min_by(F.col(value), F.col(_O)).alias("_seq_first"))
    across = Window.partitionBy(*keys).orderBy(_B)
    edges = edges.select(*keys, _B, F.lead("_seq_first").over(across).alias("_seq_cross"))
    return (
        inner.join(edges, [*keys, _B])
        .withColumn(name, F.coalesce("_seq_in", "_seq_cross"))
        .drop("_seq_in", "_seq_cross", _B, _O)
    )
