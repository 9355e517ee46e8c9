"""Ranked search: the best documents for many queries at once.

Every document is scored by the impacts of the query's terms in it, whole
numbers that grow with a term's frequency and rarity and shrink with the
document's length.

Documents stay where they are read.  Each task indexes its documents in blocks:
one list per term with the block's documents by falling impact.  A query reads
its lists from the top with the Best Position Algorithm.  Each document met gets
its full score by direct access to all lists, which also reveals its positions
there.  What no query has seen lies below the first unseen position of every
list, so the impacts at these positions bound the score of all other documents.
A query stops once this bound is strictly below its k-th best score, so equal
scores are never lost.  A task keeps its best documents of earlier blocks, and
one small table of every task's best gives the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StructField, StructType

from shoplake.llm.tables import by_bytes, running_total, stored

#: Bytes of a UTF-8 text that are no part of a term become spaces, A-Z lower case.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Cells of a block's table of positions.
BLOCK_CELLS = 16_000_000


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(TERM_BYTES).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """An index of some documents: their impact lists and positions in them.

    Documents are numbers in the order of their ids.  ``term``, ``doc`` and
    ``impact`` have an entry per term of a document, with an impact above 0."""

    def __init__(self, n_docs: int, n_terms: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.start = np.searchsorted(term, np.arange(n_terms + 1))
        self.position = np.full((n_terms, n_docs), -1, np.int32)
        self.position[term, self.doc] = np.arange(len(term)) - self.start[term]

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents, best first, equal
        scores by number; those below ``floor`` may be missing."""
        start, length = self.start[terms], self.start[terms + 1] - self.start[terms]
        terms, start, length = terms[length > 0], start[length > 0], length[length > 0]
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return found
        seen_docs = np.zeros(self.position.shape[1], bool)
        seen = [np.zeros(n + 1, bool) for n in length]  # the last one stays unseen
        unseen = np.zeros(len(terms), np.int64)  # first unseen position per list
        read, step = 0, 4 * k
        while True:
            met = np.concatenate([
                self.doc[s + read : s + min(read + step, n)] for s, n in zip(start, length, strict=True) if read < n
            ])
            met = np.unique(met[~seen_docs[met]])
            seen_docs[met] = True
            position = self.position[terms[:, None], met]
            held = position >= 0
            impact = np.where(held, self.impact[start[:, None] + np.where(held, position, 0)], 0)
            scores = np.concatenate([found[1], impact.sum(0)])
            docs = np.concatenate([found[0], met])
            top = np.lexsort((docs, -scores))[:k]
            found = docs[top], scores[top]
            bound = 0
            for i, flags in enumerate(seen):
                flags[position[i, held[i]]] = True
                unseen[i] += np.argmin(flags[unseen[i] :])
                if unseen[i] < length[i]:
                    bound += int(self.impact[start[i] + unseen[i]])
            read, step = read + step, 2 * step
            kth = int(found[1][-1]) if len(found[1]) == k else 0
            if bound == 0 or bound < max(kth, floor):
                return found


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    round_terms: int = 20_000,
) -> DataFrame:
    """The ``k`` best documents for every query: query_id, rank, id_col, score.

    A query is all rows of one query_id, NULL included, and counts each of its
    terms once.  Documents with a score above 0 are ranked from 1, equal scores
    by ascending id, a NULL id last; repeated rows are ranked each.  NULL and
    empty texts match nothing.  Queries are answered in rounds of about
    ``round_terms`` terms, which bounds what every task holds of them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            found = [sorted(set(terms_of(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["query", "terms"]
            )

    kind = queries.schema[query_id].dataType
    of_query = StructType([StructField("query", kind), *StructType.fromDDL("terms array<binary>")])
    asked = stored(
        queries.select(F.col(query_id).alias("query"), F.col(query_text).cast("string").cast("binary"))
        .mapInArrow(split, of_query)
        .groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
        .withColumn("n", F.size("terms").cast("long")).filter("n > 0"),
        "search-queries",
    )
    rounds = stored(
        running_total(asked, [F.col("query")], "n", "before")
        .select("query", "terms", F.expr(f"before div {int(round_terms)}").alias("round")),
        "search-rounds",
    )
    parts = [
        _best_of_round(docs, rounds.filter(F.col("round") == r.round), k, id_col, text_col, kind)
        for r in rounds.select("round").distinct().orderBy("round").toLocalIterator()
    ]
    result = StructType([
        StructField(query_id, kind), StructField("rank", IntegerType()),
        StructField(id_col, docs.schema[id_col].dataType), StructField("score", LongType()),
    ])
    if not parts:
        return docs.sparkSession.createDataFrame([], result)
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = best.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def _best_of_round(docs: DataFrame, round_: DataFrame, k: int, id_col: str, text_col: str, kind: DataType) -> DataFrame:
    """Every task's best documents for the queries of one round."""
    asked = round_.select("query", "terms").collect()  # bounded by the round's terms
    number = {t: i for i, t in enumerate(sorted({bytes(t) for r in asked for t in r.terms}))}
    wanted = [np.array(sorted(number[bytes(t)] for t in r.terms)) for r in asked]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            size, terms, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                here = {number[w]: n for w, n in Counter(words).items() if w in number}
                size.append(len(words))
                terms.append(list(here))
                times.append(list(here.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))],
                names=["doc", "size", "terms", "times"],
            )

    id_field = StructField("doc", docs.schema[id_col].dataType)
    counts = stored(
        docs.select(id_col, F.col(text_col).cast("string").cast("binary"))
        .mapInArrow(count, StructType([id_field, *StructType.fromDDL("size bigint, terms array<int>, times array<int>")]))
        .filter("size > 0"),
        "search-counts",
    )
    n, length = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(number), np.int64)
    for r in holding:
        weight[r.term] = term_weight(n, r["count"])
    per_block = max(1, BLOCK_CELLS // max(len(number), 1))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Best of the task so far per query: (score, id), best first.
        top: list[list[tuple[int, object]]] = [[] for _ in wanted]
        for table in _blocks(batches, per_block):
            ids = table.column("doc").to_pylist()
            sizes = table.column("size").to_numpy()
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy()
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            short = 10 + 90 * sizes * n // length
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * short[doc]))
            block = Block(len(ids), len(number), term[impact > 0], doc[impact > 0], impact[impact > 0])
            for best_here, terms in zip(top, wanted, strict=True):
                floor = best_here[-1][0] if len(best_here) == k else 0
                found = [(s, ids[d]) for d, s in zip(*map(np.ndarray.tolist, block.best(terms, k, floor))) if s >= floor]
                if found:
                    best_here += found
                    best_here.sort(key=lambda x: (-x[0], x[1] is None, x[1]))
                    del best_here[k:]
        rows = [(i, s, d) for i, found in enumerate(top) for s, d in found]
        if rows:
            at, score, doc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int32()), pa.array(score, pa.int64()), pa.array(doc, table.schema.field("doc").type)],
                names=["at", "score", "doc"],
            )

    found = counts.mapInArrow(best, StructType([*StructType.fromDDL("at int, score bigint"), id_field]))
    names = docs.sparkSession.createDataFrame(
        [(i, r.query) for i, r in enumerate(asked)], StructType([*StructType.fromDDL("at int"), StructField("query", kind)])
    )
    return found.join(F.broadcast(names), "at").select("query", "doc", "score")  # queries of one round


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows (the last one fewer), each sorted by id with NULL last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows).combine_chunks().sort_by("doc")
            held = table.slice(rows).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().sort_by("doc")
