"""Approximate answers for cheap dashboards, and stratified sampling.

Distinct users come from HyperLogLog++ sketches merged across tasks.  Heavy
hitters come from exact per-product counts: the count is one map-side
combined aggregation, as cheap as a sketch at scale and with no error.
Sampling decides each row from a hash of its event key and a seed, so a
rerun keeps the same rows however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.schema import CART, EVENT_KEY, PURCHASE, REMOVE, VIEW
from shoplake.sources.storage import replace_partitions

DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.005
# Keep probability per event type: every purchase, a tenth of carts and
# removals, a hundredth of views.
SAMPLE_FRACTIONS = {VIEW: 0.01, REMOVE: 0.1, CART: 0.1, PURCHASE: 1.0}
SAMPLE_SEED = 42
_UNIT = float(2**53)


def approx_daily_distinct_users(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date: exact events and an estimate of distinct users (relative
    standard deviation ``rsd``)."""
    return (
        clean.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count("*").alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_top_products(clean: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all view rows, with their view
    counts and share in percent."""
    per = clean.filter(F.col("event_type") == F.lit(VIEW)).groupBy("product_id").agg(
        F.count("*").alias("est_views")
    )
    # The total is one row, joined to every product by a constant key: a
    # broadcast of a single row, not a window that gathers all products.
    total = per.agg(F.sum("est_views").alias("_v")).withColumn("_one", F.lit(1))
    return (
        per.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .filter(F.col("est_views") >= F.lit(share) * F.col("_v"))
        .select("product_id", "est_views", (F.col("est_views") / F.col("_v") * 100).alias("share_pct"))
    )


def keep_probability() -> F.Column:
    p = F.lit(0.0)
    for kind, fraction in SAMPLE_FRACTIONS.items():
        p = F.when(F.col("event_type") == F.lit(kind), F.lit(fraction)).otherwise(p)
    return p


def sample_events_stratified(clean: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each clean row kept independently with its event type's probability.

    The draw is a 53-bit hash of the event key and ``seed`` scaled to
    [0, 1), so it is uniform, independent between rows and repeatable.
    """
    draw = F.pmod(F.xxhash64(*[F.col(k) for k in EVENT_KEY], F.lit(seed)), F.lit(2**53)) / F.lit(_UNIT)
    return clean.filter(draw < keep_probability())


#: Sketches of 2**14 registers err by 0.8 percent (one standard deviation).
REACH_LOG2_REGISTERS = 14


def store_daily_reach(clean: DataFrame, path: str) -> None:
    """Store one mergeable sketch of the distinct users of every day.

    Days that ``clean`` has no rows for keep what is stored."""
    daily = clean.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.hll_sketch_agg("user_id", F.lit(REACH_LOG2_REGISTERS)).alias("users")
    )
    replace_partitions(daily, path, by=["event_date"])


def reach_of_ranges(daily: DataFrame) -> DataFrame:
    """Estimated distinct users of every range of stored days: from_date,
    to_date and approx_users.

    Each range adds one day to the next shorter one, so a sketch is merged once
    per range and no event is read."""
    dates = daily.agg(F.collect_set("event_date").alias("dates"))  # one date per stored day
    starts = F.filter("dates", lambda d: d <= F.col("event_date"))
    ranges = daily.crossJoin(F.broadcast(dates)).select(F.explode(starts).alias("from_date"), F.col("event_date").alias("to_date"), "users")
    longer = Window.partitionBy("from_date").orderBy("to_date")
    return ranges.select(
        "from_date", "to_date",
        F.hll_sketch_estimate(F.hll_union_agg("users").over(longer)).cast("double").alias("approx_users"),
    )
