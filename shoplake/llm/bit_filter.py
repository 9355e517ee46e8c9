"""Sets of hashes in a fixed number of bits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import brief_shuffles

#: Hashes per row of the table that brings a filter to the driver.
PART = 1 << 15


class BitFilter:
    """Holds every hash it was made of, and a few more by chance."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, hashes: DataFrame, size: int) -> BitFilter:
        """A filter of the only column of ``hashes``, in ``size`` bits, a power
        of two of at least ``PART``.  No more than these bits are collected."""
        position = F.col(hashes.columns[0]).bitwiseAND(F.lit(size - 1))
        with brief_shuffles(hashes.sparkSession):
            parts = (
                hashes.groupBy(F.shiftright(position, 15).alias("part"))
                .agg(F.bitmap_construct_agg(position.bitwiseAND(F.lit(PART - 1))).alias("bits")).collect()
            )
        bits = np.zeros(size // 8, np.uint8)
        for r in parts:
            bits[r.part * PART // 8 : r.part * PART // 8 + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
        return cls(bits)

    def holds(self, values: np.ndarray) -> np.ndarray:
        at = values & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
