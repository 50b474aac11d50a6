"""A bit table of 64-bit hashes, by which tasks drop most rows that a later exact join would drop.

Its size is bounded: beyond the bound more rows pass in vain, and the join
after it still gives the exact result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 12, 27  # 2**27 bits are 16 MB


class KeyFilter:
    def __init__(self, bits: int, words: np.ndarray) -> None:
        self.shift = np.uint64(64 - bits)
        self.words = words

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be one of the keys; never false for a key."""
        bit = hashes >> self.shift
        return (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def key_filter(keys: DataFrame, column: str) -> KeyFilter:
    """The filter of a column of well-mixed hashes, about 16 bits a key up to the bound."""
    wanted = int(np.ceil(np.log2(16 * keys.count() + 1)))
    bits = min(max(wanted, LEAST_BITS), MOST_BITS)
    bit = F.expr(f"shiftrightunsigned(`{column}`, {64 - bits})")
    table = (
        keys.where(F.col(column).isNotNull())
        .select(bit.alias("bit"))
        .groupBy(F.expr("shiftright(bit, 6)").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("word"))
        .toArrow()
    )
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[table["at"].to_numpy()] = table["word"].to_numpy().view(np.uint64)
    return KeyFilter(bits, words)
