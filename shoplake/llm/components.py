"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component_id.

    ``links`` has two columns of one type, a link per row in any direction and
    any number of times.  component_id is the smallest node of the component.

    Each round merges every node into the first of its neighbours, in an order
    that changes with the round, and keeps the links between merged nodes.  A
    constant share of the nodes goes in every round, also along chains."""
    a, b = links.columns
    edges = stored(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "links"
    )
    merged = None
    turn = 0
    while not edges.isEmpty():
        # The first order is that of the ids: links to a smallest node end here.
        place = lambda c, t=turn: F.struct((F.xxhash64(F.lit(t), c) if t else F.lit(0)).alias("o"), F.col(c).alias("v"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(
            both.groupBy("a").agg(F.min(place("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", place("a"))["v"].alias("next")),
            "merged-nodes",
        )
        if merged is None:
            merged = step
        else:
            later = step.select(F.col("node").alias("next"), F.col("next").alias("_later"))
            merged = stored(
                merged.join(later, "next", "left").select("node", F.coalesce("_later", "next").alias("next")),
                "merged-nodes",
            )
        of_a = step.select(F.col("node").alias("a"), F.col("next").alias("_a"))
        of_b = step.select(F.col("node").alias("b"), F.col("next").alias("_b"))
        edges = stored(
            edges.join(of_a, "a").join(of_b, "b").filter("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(),
            "links",
        )
        turn += 1
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    first = stored(merged.groupBy("next").agg(F.min("node").alias("component_id")), "components")
    return merged.join(first, "next").select("node", "component_id")
