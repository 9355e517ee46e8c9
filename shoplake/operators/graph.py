"""PageRank of products over the session view-transition graph.

Ranks live in a DataFrame with one row per product and every iteration is
a join of ranks with the normalised edges and an aggregation by target, so
the graph never has to fit one machine.  The edges are dealt out by source once
and stay there; an iteration moves the ranks and one sum per task and target.
The mass of products without out-edges is spread evenly through a one-row
aggregate (broadcast).  Every iteration cuts the lineage with a reliable
checkpoint, which also holds how far each rank moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sessions import product_transitions
from shoplake.sources.workspace import shared_root

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 2000


class NotConverged(RuntimeError):
    """Raised when PageRank has not reached the tolerance."""


def _dealt_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` kept by ``key``, so that joins on it don't move these rows again."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, key).sortWithinPartitions(key).persist()
    # Spark knows how the rows lie only once they are stored.
    kept.count()
    return kept


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """PageRank of a weighted graph given as (src, dst, weight) rows.

    rank(v) = (1 - d) / n + d * (sum over edges u->v of rank(u) w(u,v) /
    out_weight(u) + dangling mass / n); iterated until the total absolute
    change is below ``tolerance``.
    """
    shared_root(edges.sparkSession)
    edges = edges.checkpoint()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (
        edges.select(F.col("src").alias("node"), F.lit(False).alias("sink"))
        .union(edges.select(F.col("dst").alias("node"), F.lit(True).alias("sink")))
        .groupBy("node").agg(F.min("sink").alias("sink"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("product_id"), F.lit(0.0).alias("pagerank"))
    shares = _dealt_out(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")), "src")
    try:
        ranks = nodes.withColumn("rank", F.lit(1.0 / n))
        for _ in range(max_iterations):
            ranks = _next_ranks(ranks, shares, n, damping).checkpoint()
            if ranks.agg(F.sum("change")).first()[0] < tolerance:
                return ranks.select(F.col("node").alias("product_id"), F.col("rank").alias("pagerank"))
    finally:
        shares.unpersist()
    raise NotConverged(f"PageRank did not reach {tolerance} in {max_iterations} iterations")


def _next_ranks(ranks: DataFrame, shares: DataFrame, n: int, damping: float) -> DataFrame:
    """One iteration: each node's new rank, and how far it is from the old one."""
    received = (
        ranks.select(F.col("node").alias("src"), "rank").join(shares, "src")
        .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
    )
    dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0)).alias("_dangling"))
    rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (
        F.coalesce(F.col("_in"), F.lit(0.0)) + F.col("_dangling") / F.lit(n)
    )
    return (
        ranks.join(received, "node", "left").crossJoin(F.broadcast(dangling))
        .select("node", "sink", rank.alias("new"), F.abs(rank - F.col("rank")).alias("change"))
        .withColumnRenamed("new", "rank")
    )


def product_pagerank(clean: DataFrame) -> DataFrame:
    """PageRank of products in the graph of view transitions, weighted by
    how often shoppers moved from one product to the next."""
    edges = product_transitions(clean).select(
        F.col("from_product").alias("src"),
        F.col("to_product").alias("dst"),
        F.col("transitions").cast("double").alias("weight"),
    )
    return pagerank(edges)
