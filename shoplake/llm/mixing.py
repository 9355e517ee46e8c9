"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of its source's words served up to it, divided by the
source's target.  Half of its own words count, so that a source ends within
half a document of its target.  Serving all queues in order of that time up to the total
budget gives each source its target, whatever the sizes of its documents.
A source smaller than its target is served again from the start, at most
``max_repeats`` times in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import running_total, stored, with_own_id

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Words to take from each source: source, source_size, target, source_start.

    ``sizes`` has a row per document with ``source`` and ``size``.  Sources
    in code-point order, NULL last, take ``weights`` in turn, and share
    ``share`` of all words in proportion.  No target exceeds ``max_repeats``
    times its source; what is cut off goes to the other sources by weight.
    ``source_start`` is the size of the sources before this one."""
    first = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(first) - 1, F.lit(len(weights))) + 1
    table = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("source_start", F.sum("source_size").over(first) - F.col("source_size"))
        .withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    )
    # Sources reach their caps in order of cap over weight.  With those before
    # this one capped, the rest of the budget rises to this level per weight.
    everything = Window.partitionBy()
    upto = ratio.rowsBetween(Window.unboundedPreceding, 0)
    capped_before = F.sum("_cap").over(upto) - F.col("_cap")
    weight_left = F.sum("_weight").over(everything) - F.sum("_weight").over(upto) + F.col("_weight")
    budget = F.sum("source_size").over(everything) * float(share)
    levels = table.withColumn("_level", (budget - capped_before) / weight_left)
    return levels.withColumn(
        "target", F.least(F.col("_cap"), F.col("_weight") * F.max("_level").over(everything))
    ).select("source", "source_size", "target", "source_start")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per input row: ``id_col``, source, size (words), source_size,
    target, copies (0 to ``max_repeats``) and taken (size times copies).

    NULL and empty texts have size 0 and are taken once.  A NULL source is a
    source of its own.  Rows that repeat an id are queued one by one.  Equal
    inputs give equal mixes: the shuffle is a hash of the id and ``seed``."""
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    shuffled = [
        F.col("source").asc_nulls_last(),
        F.xxhash64(F.lit(seed), F.col("id")).asc(),
        F.col("id").asc(),
        F.col("size").asc(),
        F.col("row").asc(),
    ]
    queued = running_total(sizes, shuffled, "size", "start").join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    )
    served = F.col("round") * F.col("source_size") + F.col("start") - F.col("source_start")
    turns = (
        queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("finish", F.coalesce(F.try_divide(served + F.col("size") / 2, F.col("target")), F.lit(0.0)))
        # A later round that starts beyond the target is never reached.
        .filter((F.col("round") == 0) | ((served < F.col("target")) & (F.col("size") > 0)))
        .select("id", "source", "row", "size", "source_size", "target", "round", "finish")
    )
    by_finish = [F.col("finish").asc(), F.xxhash64("id", "round").asc(), F.col("row").asc()]
    budget = sizes.agg((F.coalesce(F.sum("size"), F.lit(0)) * float(share)).alias("budget"))
    taken = (F.col("before") + F.col("size") <= F.col("budget")).cast("int")
    return (
        running_total(turns, by_finish, "size", "before")
        .join(F.broadcast(budget))  # one row
        .groupBy("row", "id", "source", "size", "source_size", "target")
        .agg(F.sum(taken).cast("int").alias("copies"))
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as :func:`mix_sources` takes it.

    Columns are those of ``docs``.  Rows that repeat an id or have none are
    documents of their own."""
    rows = with_own_id(docs, id_col)
    plan = mix_sources(rows, id_col="_row", **options).filter("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (
        rows.join(plan, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
