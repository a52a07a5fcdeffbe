"""A bounded-size Bloom filter that is built with Spark and queried inside kernels."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from moundline.operators.materialize import Materialized

# Caps the filter at 2 ** 22 64-bit words (32 MB).
_MAX_INDEX_BITS = 22
# Each key sets six bits in one word, each selected by a 6-bit slice of the key's low bits.
_HASH_SHIFTS = range(0, 36, 6)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes with no false negatives.

    The false positive rate is below 1 in 10,000 for up to four million members. Beyond that, the
    size is capped and the false positive rate increases.
    """

    words: np.ndarray
    index_bits: int

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False means it is definitely absent."""
        words = self.words[hashes >> (64 - self.index_bits)]
        bits = (words >> ((hashes >> shift) & 63) for shift in _HASH_SHIFTS)
        return (reduce(np.bitwise_and, bits) & 1).astype(bool)


def build_bloom_filter(members: Materialized, hash_col: str) -> BloomFilter:
    """Build a filter from a column of well-mixed 64-bit hashes, collecting only the bit array."""
    index_bits = min(max(members.row_count.bit_length(), 10), _MAX_INDEX_BITS)
    mask_exprs = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _HASH_SHIFTS
    )
    nonzero_words = (
        members.frame.groupBy(
            shiftrightunsigned(hash_col, 64 - index_bits).alias("index")
        )
        .agg(bit_or(expr(" | ".join(mask_exprs))).alias("word"))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.uint64)
    words[nonzero_words["index"].to_numpy()] = (
        nonzero_words["word"].to_numpy().view(np.uint64)
    )
    return BloomFilter(words, index_bits)
