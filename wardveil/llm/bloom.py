"""A Bloom filter that Spark builds from a column of hashes and that tasks probe with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 2**21 words (16 MiB). Additional hashes only raise the false positive rate.
_MAX_ADDRESS_BITS = 21

# A hash's top bits select a word. The six-bit fields at these offsets each select a bit within it.
_FIELDS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast membership filter with no false negatives and few false positives."""

    words: Broadcast
    shift: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned 64-bit hashes that may be in the filter."""
        masks = reduce(
            np.bitwise_or, (np.uint64(1) << (hashes >> pos & 63) for pos in _FIELDS)
        )
        words = self.words.value[(hashes >> self.shift).view(np.int64)]
        return np.flatnonzero(words & masks == masks)


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build and broadcast a Bloom filter from a column of uniformly distributed 64-bit hashes."""
    address_bits = min(df.count().bit_length() + 2, _MAX_ADDRESS_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(`{column}`, {pos}) & 63))" for pos in _FIELDS
    )
    address = F.shiftrightunsigned(column, 64 - address_bits)
    addresses, masks = df.groupBy(address).agg(F.bit_or(F.expr(mask))).toArrow().columns
    words = np.zeros(1 << address_bits, np.uint64)
    words[addresses.to_numpy()] = masks.to_numpy().view(np.uint64)
    return BloomFilter(df.sparkSession.sparkContext.broadcast(words), 64 - address_bits)
