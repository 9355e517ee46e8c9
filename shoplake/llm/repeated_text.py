"""Remove passages that occur more than once anywhere in a corpus.

The longest-previous-factor array of a text gives, for every position, the
length of the longest passage that starts there and also earlier.  It follows
from the suffix array: in suffix order, a position's earlier matches are next to
it, at the nearest smaller positions.  Only whether that length reaches
``min_bytes`` matters here, so suffixes are ordered by a 64-bit hash of their
first ``min_bytes`` bytes: positions with equal passages become neighbours, and
the order of all others is of no account.

The array is built in pieces.  Documents are dealt into blocks; every block
sends the hashes that could repeat, split by range, to one task per range, which
puts them in order and tells each block which of its passages occur in other or
earlier blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bit_filter import BitFilter
from shoplake.llm.similar_documents import SliceHashes
from shoplake.llm.tables import stored, with_own_id

#: Bytes hashed at an anchor, a position that any copy of a passage also picks.
ANCHOR = 32


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    rows = -(-len(x) // width)
    fill = np.full(rows * width, x[-1], x.dtype)
    fill[: len(x)] = x
    table = fill.reshape(rows, width)
    ahead = pick.accumulate(table, axis=1).ravel()
    behind = pick.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(hashes: SliceHashes, size: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of a text, its anchor: the smallest hash within it.
    And the hashes of all anchors, each as often as it stands in the text.

    Equal passages have equal anchors."""
    at = np.arange(size - ANCHOR + 1)
    values = hashes(at, at + ANCHOR)
    width = min_bytes - ANCHOR + 1
    lowest = sliding(np.minimum, values, width)
    edge = np.zeros(width - 1, np.uint64)
    picked = sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == values
    return lowest, values[picked]


def possible_repeats(text: bytes, min_bytes: int, shared: BitFilter) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the passages whose anchor occurs again."""
    if len(text) < min_bytes:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    hashes = SliceHashes(text)
    starts = np.flatnonzero(shared.holds(anchors(hashes, len(text), min_bytes)[0]))
    return starts, hashes(starts, starts + min_bytes)


def in_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For passages by position: whether each occurs again, and whether it
    occurs earlier.

    A stable sort by hash is the suffix order; within a run of equal passages,
    the previous smaller position is the entry before."""
    order = np.argsort(values, kind="stable")
    equal = values[order][1:] == values[order][:-1]
    earlier, again = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order[1:]] = equal
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    return again, earlier


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
    keep_first: bool = True,
    keep_text: bool = False,
    block_bytes: int = 2 << 20,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """Returns id_col, n_bytes, n_removed, n_spans and kept_sha256 for every
    row and, with ``keep_text``, text: what is left of it.

    Every byte covered by a passage of ``min_bytes`` bytes that also starts at
    another place is removed; with ``keep_first``, only if that place comes
    earlier in the order of block, id and position.  Texts are UTF-8 bytes, a
    NULL text is empty, and matches never cross documents.  With ``keep_text``,
    characters cut in two are dropped.  Rows that repeat an id or have none are
    documents of their own, after all others.

    ``filter_bits``, a power of two, bounds the memory that preselects
    passages; if it is small for a corpus, more passages are compared."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = with_own_id(docs, id_col, "_id")
    rows = own.select(F.col("_id").alias("id"), text.alias("text"))
    keys = stored(
        rows.select("id", F.xxhash64("text").alias("key"), F.octet_length("text").cast("long").alias("size")), "text-keys"
    )
    total = keys.agg(F.sum("size")).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    ranges = int(total // (16 * block_bytes)) + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    # Whole texts that occur again need no comparison: only the first takes part.
    copied = stored(
        keys.filter(F.col("size") >= min_bytes).groupBy("key", "size")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"),
        "copied-texts",
    )
    copies = stored(
        keys.join(copied, ["key", "size"]).select(block, "id", "first").distinct(), "copies"
    )

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for offset in range(0, whole.num_rows, 512):
                batch = whole.slice(offset, 512)
                found = []
                for t in batch.column(1).to_pylist():
                    data = t.encode()
                    found.append(anchors(SliceHashes(data), len(data), min_bytes)[1] if len(data) >= min_bytes else np.zeros(0, np.uint64))
                counts = [len(f) for f in found]
                values = np.concatenate(found)
                owner = np.repeat(np.arange(len(counts)), counts)
                # The same anchor twice in a text counts as shared.
                order = np.lexsort((owner, values))
                twice = np.zeros(len(values), bool)
                twice[1:] = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
                keys_of = batch.column(0).take(pa.array(owner[order]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[order].view(np.int64)), keys_of, pa.array(twice)], names=["anchor", "key", "twice"]
                )

    shared = (
        rows.select(F.xxhash64("text").alias("key"), "text")
        .mapInArrow(find_anchors, "anchor long, key long, twice boolean")
        .groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("twice").alias("twice"))
        .filter("twice or low <> high").select("anchor")
    )
    preselected = docs.sparkSession.sparkContext.broadcast(BitFilter.of(shared, filter_bits))

    def candidates(left: pa.Table, first_of: dict[int, int]) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray]]:
        """Of a block's documents in order: row, start of their passages in the
        block, text, positions and hashes."""
        ids, texts, at = left.column("id").to_numpy(), left.column("text"), 0
        done = set()
        for row in np.argsort(ids, kind="stable").tolist():
            data = texts[row].as_py().encode()
            id_ = int(ids[row])
            if id_ in first_of and (first_of[id_] != id_ or id_ in done):
                starts, values = np.zeros(0, int), np.zeros(0, np.uint64)
            else:
                starts, values = possible_repeats(data, min_bytes, preselected.value)
                done.add(id_)
            yield row, at, data, starts, values
            at += len(starts)

    def spread(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        first_of = dict(zip(right.column("id").to_pylist(), right.column("first").to_pylist(), strict=True))
        values = [v for *_, v in candidates(left, first_of)]
        sent = np.unique(np.concatenate(values)) if values else np.zeros(0, np.uint64)
        parts = np.searchsorted(sent, range_edges(ranges))
        pieces = [sent[a:b].tobytes() for a, b in zip([0, *parts], [*parts, len(sent)], strict=True)]
        return pa.table({
            "block": pa.array([key[0].as_py()] * ranges, pa.int32()),
            "part": pa.array(range(ranges), pa.int32()), "hashes": pa.array(pieces, pa.binary()),
        })

    def order_range(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        found = [np.frombuffer(h.as_buffer(), np.uint64) for h in table.column("hashes")]
        again, earlier = in_order(np.concatenate(found))
        edges = np.cumsum([0, *map(len, found)])
        packed = lambda x: pa.array([np.packbits(x[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        return pa.table({
            "block": table.column("block"), "part": table.column("part"), "n": pa.array(np.diff(edges)),
            "again": packed(again), "earlier": packed(earlier),
        })

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        known = right.filter(right.column("id").is_valid())
        first_of = dict(zip(known.column("id").to_pylist(), known.column("first").to_pylist(), strict=True))
        told = right.filter(right.column("part").is_valid()).sort_by("part")
        which = "earlier" if keep_first else "again"
        flags = [np.unpackbits(np.frombuffer(f.as_buffer(), np.uint8), count=n).astype(bool)
                 for f, n in zip(told.column(which), told.column("n").to_pylist(), strict=True)]
        elsewhere = np.concatenate(flags) if flags else np.zeros(0, bool)
        found = list(candidates(left, first_of))
        values = np.concatenate([v for *_, v in found]) if found else np.zeros(0, np.uint64)
        again, earlier = in_order(values)
        out = (earlier if keep_first else again) | elsewhere[np.unique(values, return_inverse=True)[1]]
        ids, results, seen = left.column("id").to_pylist(), [], set()
        for row, at, data, starts, _ in found:
            change = np.zeros(len(data) + 1, np.int32)
            if ids[row] in first_of and (not keep_first or first_of[ids[row]] != ids[row] or ids[row] in seen):
                change[0], change[-1] = 1, -1  # a copy of a whole text
            else:
                gone = starts[out[at : at + len(starts)]]
                change[gone] += 1
                change[gone + min_bytes] -= 1
            seen.add(ids[row])
            removed = np.cumsum(change)[:-1] > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if spans else data
            results.append({
                "id": ids[row], "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans,
                "kept_sha256": hashlib.sha256(kept).hexdigest(),
            } | ({"text": kept.decode("utf-8", "ignore")} if keep_text else {}))
        return pa.Table.from_pylist(results, schema=arrow)

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * keep_text
    long, string = pa.int64(), pa.string()
    arrow = pa.schema([("id", long), ("n_bytes", long), ("n_removed", long), ("n_spans", long), ("kept_sha256", string)]
                      + [("text", string)] * keep_text)
    in_blocks = rows.select(block, "id", "text").groupBy("block")
    told = stored(
        in_blocks.cogroup(copies.groupBy("block")).applyInArrow(spread, "block int, part int, hashes binary")
        .groupBy("part").applyInArrow(order_range, "block int, part int, n long, again binary, earlier binary"),
        "passage-order",
    )
    notes = copies.unionByName(told, allowMissingColumns=True).groupBy("block")
    left = in_blocks.cogroup(notes).applyInArrow(cut, schema)
    # Numbers above all ids become ids again.
    renamed = own.filter(~F.col("_id").eqNullSafe(F.col(id_col).cast("long"))).select(
        F.col("_id").alias("id"), F.col(id_col).alias("_given"), F.lit(True).alias("_renamed")
    )
    given = F.when(F.col("_renamed"), F.col("_given")).otherwise(F.col("id").cast(docs.schema[id_col].dataType))
    return left.join(renamed, "id", "left").select(given.alias(id_col), *left.columns[1:])


def range_edges(ranges: int) -> np.ndarray:
    """Hashes at which equal ranges of all 64-bit values begin, but the first."""
    return np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with repeated passages removed where they occur again.

    Columns are those of ``docs``.  A document of which nothing is left goes;
    empty documents stay.  Rows that repeat an id or have none are documents of
    their own."""
    rows = with_own_id(docs, id_col)
    cut = repeated_passages(rows, "_row", text_col, keep_text=True, **options)
    left = cut.filter("n_removed < n_bytes or n_bytes = 0").select(
        "_row", F.col("text").alias("_text"), F.col("n_removed").alias("_removed")
    )
    columns = [F.when(F.col("_removed") > 0, F.col("_text")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c)
               for c in docs.columns]
    return rows.join(left, "_row").select(*columns)
