"""A set of 64-bit codes as one bit array of fixed size: it never misses a code and lets some others through."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BitFilter:
    """Codes are known if their bit is set. The array's size doesn't depend on how many codes are added."""

    def __init__(self, bits: int = 1 << 26):
        self._mask = np.uint64(bits - 1)
        self._bytes = np.zeros(bits // 8, np.uint8)

    def add(self, codes: DataFrame, column: str) -> None:
        """Add a column of signed codes; tasks send bitmaps, at most the array's size in all."""
        bit = F.col(column).bitwiseAND(F.lit(int(self._mask))) + 1  # the bitmap functions count from 1
        parts = codes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator()
        for part in parts:
            bits = np.frombuffer(bytes(part["bits"]), np.uint8)
            self._bytes[(part["bucket"] - 1) * len(bits):][:len(bits)] |= bits

    def __or__(self, other: BitFilter) -> BitFilter:
        """The codes of both filters, which have the same size."""
        both = BitFilter(8 * len(self._bytes))
        both._bytes = self._bytes | other._bytes
        return both

    def known(self, codes: np.ndarray) -> np.ndarray:
        bit = codes & self._mask
        return self._bytes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
