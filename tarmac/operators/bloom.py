"""A blocked Bloom filter, built with an aggregation and probed with a broadcast join, entirely in generated code.

The filter is a table of blocks of eight 64-bit words. A key sets at most one bit in each word of a single block, so a
probe is one lookup. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil, exp, log
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Maximum filter size, regardless of key count. Overfilling the filter only raises the false positive rate.
FILTER_BYTES = 64 << 20
BITS_PER_KEY = 16

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter parameters: the number of ``blocks``, and the number of ``bits`` a key sets within its block."""

    blocks: int
    bits: int

    @classmethod
    def sized_for(cls, num_keys: int, max_bytes: int = FILTER_BYTES) -> "BloomFilter":
        """Size a filter within ``max_bytes`` to minimise false positives for up to ``num_keys`` distinct keys."""
        blocks = max(
            min(
                ceil(num_keys * BITS_PER_KEY / _BLOCK_BITS),
                max_bytes * 8 // _BLOCK_BITS,
            ),
            1,
        )
        return cls(
            blocks,
            min(
                max(round(log(2) * blocks * _BLOCK_BITS / max(num_keys, 1)), 1),
                _WORDS_PER_BLOCK,
            ),
        )

    def error_rate(self, num_keys: int) -> float:
        """Estimate the false positive rate for ``num_keys`` keys. Uneven block load raises the actual rate slightly."""
        return (
            1 - exp(-self.bits * num_keys / (self.blocks * _BLOCK_BITS))
        ) ** self.bits

    def build(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        """Build the non-empty blocks from 64-bit fingerprints. Duplicate keys are combined before the shuffle."""
        words = (
            bit_or(mask).alias(f"_word{i}") for i, mask in enumerate(self._masks())
        )
        return self._hashed(df, fingerprint).groupBy("_block").agg(*words)

    def screen(
        self,
        df: DataFrame,
        fingerprint: Column,
        blocks: DataFrame,
        how: str = "left_semi",
    ) -> DataFrame:
        """Return rows whose fingerprint may be in the filter, including false positives, without shuffling them.

        With ``how="left_anti"``, return the remaining rows, which are definitely not in the filter.
        """
        bit_checks = (
            mask.bitwiseAND(bitwise_not(f"_word{i}")) == 0
            for i, mask in enumerate(self._masks())
        )
        broadcast_blocks = broadcast(blocks.withColumnRenamed("_block", "_filled"))
        join_condition = reduce(and_, bit_checks, col("_block") == col("_filled"))
        return (
            self._hashed(df, fingerprint)
            .join(broadcast_blocks, join_condition, how)
            .drop("_block", "_bits")
        )

    def _hashed(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        return df.withColumns(
            {
                "_block": pmod(fingerprint, lit(self.blocks)),
                "_bits": xxhash64(fingerprint),
            }
        )

    def _masks(self) -> list[Column]:
        """Return one bitmask per word. Six hash bits select each word's bit, and the top three select the words used."""
        is_used_sql = f"((shiftrightunsigned(_bits, 61) + {{}}) & {_WORDS_PER_BLOCK - 1}) < {self.bits}"
        bit_sql = "shiftleft(1L, int(shiftright(_bits, {}) & 63))"
        return [
            expr(f"IF({is_used_sql.format(i)}, {bit_sql.format(6 * i)}, 0L)")
            for i in range(_WORDS_PER_BLOCK)
        ]
