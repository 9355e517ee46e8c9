"""Orders in which shoppers commonly view products within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schema import VIEW
from shoplake.sources.workspace import shared_root

MIN_SHARE_INVERSE = 1000  # a path stands in at least one of a thousand trails
MIN_TRAILS = 2


def view_trails(clean: DataFrame) -> DataFrame:
    """user_session and trail: the products a session viewed, in order of time,
    then product.  Equal neighbours are one step; views without a session or a
    time have no place in a trail."""
    views = clean.filter(
        (F.col("event_type") == F.lit(VIEW)) & F.col("user_session").isNotNull() & F.col("event_time").isNotNull()
    )
    viewed = F.transform(F.sort_array(F.collect_list(F.struct("event_time", "product_id"))), lambda v: v["product_id"])
    new_step = lambda p, i: (i == 0) | (p != F.get("viewed", i - 1))
    return (
        views.groupBy("user_session").agg(viewed.alias("viewed"))
        .select("user_session", F.filter("viewed", new_step).alias("trail"))
    )


def frequent_paths(clean: DataFrame, min_trails: int = MIN_TRAILS, one_in: int = MIN_SHARE_INVERSE) -> DataFrame:
    """Sequences of two or more products that many trails contain: path, sessions.

    A trail contains a path if it has the path's products in that order, with
    or without others in between, and counts once.  Listed are the paths of at
    least ``min_trails`` trails and of at least one in ``one_in`` of all trails,
    whatever their length."""
    shared_root(clean.sparkSession)
    trails = view_trails(clean).select(F.transform("trail", lambda p: F.array(p)).alias("sequence")).checkpoint()
    size = F.size("sequence")
    total, longest = trails.agg(F.count("*"), F.coalesce(F.max(size), F.lit(0))).first()
    if longest < 2:
        return trails.select(F.flatten("sequence").alias("path"), F.lit(0).cast("long").alias("sessions")).limit(0)
    least = max(min_trails, -(-total // one_in))
    # Half a trail less than wanted, so that rounding the share loses no path.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(trails)
    return found.filter(size > 1).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))
