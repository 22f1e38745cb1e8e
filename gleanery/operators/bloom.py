"""A bounded-size Bloom filter over any number of keys, used to pre-filter rows before an exact join.

The filter is a table of *blocks* of eight 64-bit words. Each key maps to one block and sets one bit in each
of its words (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It can
therefore be built with one aggregation and probed with one broadcast join, both inside the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

_WORDS_PER_BLOCK = 8
# This load gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# 32 MB of bits. Beyond 16 million keys the filter stops growing and the false positive rate rises.
_MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives. Key matching is null-safe."""

    key: dict[str, str]
    size: int
    blocks: DataFrame

    @staticmethod
    def of(
        df: DataFrame, key_columns: Sequence[str], most_blocks: int = _MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from the `key_columns` of a stored or staged table."""
        num_blocks = min(max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1), most_blocks)
        key_types = dict(df.select(*key_columns).dtypes)
        word_aggs = (
            expr(f"bit_or({mask}) AS _word_{i}")
            for i, mask in enumerate(_bit_mask_exprs(key_types))
        )
        return BloomFilter(
            key_types,
            num_blocks,
            df.groupBy(_block(key_types, num_blocks).alias("_block")).agg(*word_aggs),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling `df`."""
        return self._probe(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `passing`)."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            self.blocks[i].bitwiseAND(expr(mask)) != 0
            for i, mask in enumerate(_bit_mask_exprs(self.key), 1)
        )
        join_condition = reduce(
            and_, bit_checks, self.blocks[0] == _block(self.key, self.size)
        )
        return df.join(broadcast(self.blocks), join_condition, how)


def _hash_expr(key_types: dict[str, str], seed: int) -> str:
    """Build SQL that hashes the key cast to the filter's types, since equal values of different types hash differently."""
    cast_exprs = ", ".join(
        f"try_cast(`{name}` AS {dtype})" for name, dtype in key_types.items()
    )
    return f"xxhash64({seed}, {cast_exprs})"


def _block(key_types: dict[str, str], num_blocks: int) -> Column:
    return expr(f"pmod({_hash_expr(key_types, 0)}, {num_blocks})")


def _bit_mask_exprs(key_types: dict[str, str]) -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright({_hash_expr(key_types, 1)}, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
