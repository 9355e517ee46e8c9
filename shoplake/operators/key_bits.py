"""Tell rows that may have a partner from rows that cannot, without moving them.

A set of keys is kept as bits: the hash of a key sets one bit in a table of at
most ``WORDS`` rows, which every task gets as a broadcast.  A row whose bit is
not set has no partner in the set, so only the other rows, the partners and a
few more by chance, need to be shuffled and compared exactly.  The table has a
fixed size; with very many keys more rows take the exact way, and no result
changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a table of bits; each holds 64.
WORDS = 1 << 20


def key_hash(keys: Sequence[str]) -> Column:
    """Equal keys have equal hashes; NULL equals NULL."""
    return F.xxhash64(*keys)


def _word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 6).bitwiseAND(F.lit(WORDS - 1))


def key_bits(hashes: DataFrame) -> DataFrame:
    """The table of bits for the hashes in the only column of ``hashes``."""
    named = hashes.toDF("_hash")
    return named.groupBy(_word(F.col("_hash")).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_hash & 63 as int))")).alias("_bits")
    )


def split_by_bits(df: DataFrame, keys: Sequence[str], bits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key is surely not in the set, and the others."""
    hashed = key_hash(keys)
    marked = df.withColumn("_word", _word(hashed)).join(F.broadcast(bits), "_word", "left")
    found = F.coalesce(F.getbit("_bits", hashed.bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == F.lit(1)
    return marked.filter(~found).select(*df.columns), marked.filter(found).select(*df.columns)


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal columns; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in keys])


def rows_with_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose key ``wanted`` has."""
    _, found = split_by_bits(df, keys, key_bits(wanted.select(key_hash(keys))))
    return found.join(wanted, same_keys(found, wanted, keys), "left_semi")


def rows_without_keys(df: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key ``unwanted`` does not have: those that stay
    where they are, and the few that had to be shuffled to find out."""
    single, found = split_by_bits(df, keys, key_bits(unwanted.select(key_hash(keys))))
    return single, found.join(unwanted, same_keys(found, unwanted, keys), "left_anti")
