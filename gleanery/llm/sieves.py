"""A bounded-size bitmap for approximate membership tests on integer sets of any size inside Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright

# Prime sizes spread ids with a common stride across the bitmap. The largest bitmap takes 32 MB.
_PRIME_SIZES = (65_521, 1_048_573, 16_777_213, 268_435_399)


@dataclass(frozen=True)
class Sieve:
    """A bitmap filter with no false negatives. The false positive rate rises as the set outgrows the bitmap."""

    size: int
    words: np.ndarray

    @staticmethod
    def of(df: DataFrame, column: str, bits_per_key: int = 16) -> "Sieve":
        """Build a filter from a stored table's integer column. The false positive rate is about 1 / `bits_per_key`."""
        required_bits = df.count() * bits_per_key
        size = next(
            (size for size in _PRIME_SIZES if size >= required_bits), _PRIME_SIZES[-1]
        )
        positions = df.select(
            pmod(col(column).cast("long"), lit(size)).cast("int").alias("place")
        )
        bits = expr("bit_or(shiftleft(1L, place % 64))").alias("bits")
        nonzero_words = (
            positions.groupBy(shiftright("place", 6).alias("word")).agg(bits).toArrow()
        )
        words = np.zeros(size // 64 + 1, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return Sieve(size, words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        positions = keys % self.size
        return self.words[positions >> 6] >> (positions & 63) & 1 == 1
