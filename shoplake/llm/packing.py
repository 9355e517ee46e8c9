"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut from the end into whole sequences;
what is left at their start, and every shorter document, is packed.  Packing
runs in independent blocks: pieces are placed in turn, then a local search moves
and exchanges them between underfull sequences so that one gets fuller, until
the emptiest sequences hold nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from shoplake.llm.tables import stored
from shoplake.llm.vocabulary import PRETOKEN, added_tokens, byte_tokens

#: White space in a row, in characters, that the faster encoder surely takes.
LONG_SPACE = 100_000
SPACES = re.compile(r"\s++")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    """The file's vocabulary in an encoder that gives the same ids sooner."""
    return tiktoken.Encoding(
        path, pat_str=PRETOKEN, mergeable_ranks=byte_tokens(path), special_tokens=added_tokens(path)
    )


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(text: str, path: str) -> list[int]:
    """Token ids of a whole text.

    The faster encoder gives up on a very long run of white space; such texts
    take the tokenizer itself, which is slower and gives the same ids."""
    if len(text) > LONG_SPACE and any(len(m[0]) > LONG_SPACE for m in SPACES.finditer(text)):
        return _tokenizer(path).encode(text, add_special_tokens=False).ids
    encoding = _encoding(path)
    added = encoding.special_tokens_set
    return encoding.encode(text, allowed_special=added) if added else encoding.encode_ordinary(text)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``length``.

    A document is its text's ids followed by ``end_id``; a NULL text counts as
    empty.  Returns id_col, piece (from 0), start, length, ids_crc32 and, with
    ``keep_ids``, the ids themselves.  All pieces but the first are full."""
    id_type = docs.schema[id_col].dataType
    fields = [
        StructField(id_col, id_type),
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
    ]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))
    names = [f.name for f in fields]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    tokens = encode(text or "", tokenizer_file)
                    tokens.append(end_id)
                    data, n = np.array(tokens, "<u4"), len(tokens)
                    start, upto = 0, n % length or length
                    piece = 0
                    while start < n:
                        part = data[start:upto]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(upto - start)
                        sums.append(zlib.crc32(part))
                        if keep_ids:
                            ids.append(part.view("<i4"))
                        piece, start, upto = piece + 1, upto, upto + length
                columns = [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ]
                if keep_ids:
                    edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(flat)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, StructType(fields))


def in_turn(size: Sequence[int], room: int) -> list[list[int]]:
    """Place items in the order given, a new bin for each that finds no room."""
    bins: list[list[int]] = []
    left = 0
    for item, s in enumerate(size):
        if s > left:
            bins.append([])
            left = room
        bins[-1].append(item)
        left -= s
    return bins


class OpenPieces:
    """The pieces of underfull bins, found by size."""

    def __init__(self, size: Sequence[int], room: int):
        self.size = size
        self.of_size: list[set[int]] = [set() for _ in range(room + 1)]
        self.sizes = 0  # bit s is set while a piece of size s is here

    def add(self, items: Iterable[int]) -> None:
        for i in items:
            self.of_size[self.size[i]].add(i)
            self.sizes |= 1 << self.size[i]

    def drop(self, items: Iterable[int]) -> None:
        for i in items:
            same = self.of_size[self.size[i]]
            same.discard(i)
            if not same:
                self.sizes &= ~(1 << self.size[i])

    def largest(self, upto: int) -> int:
        """The largest size here that is not above ``upto``; -1 if there is none."""
        return (self.sizes & ((2 << upto) - 1)).bit_length() - 1


def exchange(mine: Sequence[int], size: Sequence[int], gap: int, others: OpenPieces) -> tuple[int, int, tuple[int, ...]]:
    """What fills a bin most, up to its ``gap``: the gain, the size of the piece
    to take from another bin, and none, one or two pieces to give for it."""
    singles = [(size[x], (x,)) for x in mine]
    pairs = [(size[x] + size[y], (x, y)) for i, x in enumerate(mine) for y in mine[:i]]
    best: tuple[int, int, tuple[int, ...]] = (0, 0, ())
    for given, out in [(0, ()), *singles, *pairs]:
        taken = others.largest(given + gap)
        if taken - given > best[0]:
            best = (taken - given, taken, out)
            if best[0] == gap:
                break
    return best


def improve(bins: list[list[int]], size: Sequence[int], room: int) -> list[list[int]]:
    """Move and exchange pieces between underfull bins until some are empty.

    Bins are filled one after the other, those with the largest pieces first,
    as these fit in the fewest places.  A bin that gets full raises the sum of
    squared fills, whichever bins gave to it; a single step on the way there may
    lower it.  The search is over when a pass empties no bin, or when fewer bins
    could not hold the pieces."""
    bins = [list(b) for b in bins]
    fill = [sum(size[i] for i in b) for b in bins]
    home = {i: n for n, b in enumerate(bins) for i in b}
    fewest = -(-sum(fill) // room)
    used, before = len(bins), len(bins) + 1
    while fewest < used < before:
        before = used
        under = [n for n, f in enumerate(fill) if 0 < f < room]
        others = OpenPieces(size, room)
        others.add(i for n in under for i in bins[n])
        for to in sorted(under, key=lambda n: -max(size[i] for i in bins[n])):
            others.drop(bins[to])
            while 0 < fill[to] < room:
                gain, taken, out = exchange(bins[to], size, room - fill[to], others)
                if not gain:
                    break
                piece = next(iter(others.of_size[taken]))
                at = home[piece]
                others.drop([piece])
                others.add(out)
                bins[at] = [i for i in bins[at] if i != piece] + list(out)
                bins[to] = [i for i in bins[to] if i not in out] + [piece]
                home |= {piece: to} | dict.fromkeys(out, at)
                fill[at] -= gain
                fill[to] += gain
        used = sum(f > 0 for f in fill)
    return [b for b in bins if b]


def pack_pieces(
    pieces: DataFrame, id_col: str = "doc_id", length: int = 1024, block_pieces: int = 8192
) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    A full piece is a sequence.  The others are dealt at random into blocks of
    about ``block_pieces``, each packed by one task; a block ends with at most
    a few sequences that are not full.  Repeated rows are packed as often as
    they occur.  ``pieces`` must be a stored table, so that a repeated task
    reads the same rows."""
    full = pieces.filter(F.col("length") >= length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.filter(F.col("length") < length)
    blocks = max(1, -(-short.count() // block_pieces))
    schema = StructType(
        [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_block"])
        size = table.column("length").to_pylist()
        bins = improve(in_turn(size, length), size, length)
        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for number, items in enumerate(bins):
            at = 0
            for i in items:
                sequence[i], offset[i] = key[0].as_py() * 2**32 + number, at
                at += size[i]
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    # By row and not by content, so that repeated rows spread over all blocks.
    dealt = short.withColumn("_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    return full.unionByName(dealt.groupBy("_block").applyInArrow(pack, schema))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise and pack ``docs``: the columns of :func:`token_pieces` plus
    sequence_id and offset.  An empty table gives an empty result."""
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, length, end_id, keep_ids)
    return pack_pieces(stored(pieces, "token-pieces"), id_col, length)
