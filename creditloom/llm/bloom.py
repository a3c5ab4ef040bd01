"""A blocked Bloom filter that is built and probed using only DataFrame functions.

A key's hash selects one block of eight 64-bit words (a cache line) and one bit in each word. The
filter is a table with one row per block, so a probe is a single lookup in a broadcast of bounded
size. There are no false negatives. Exceeding the capacity only raises the false positive rate.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

WORDS_PER_BLOCK = 8

# At 16 bits per key, the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the broadcast bit array at 64 MiB, which is enough for 33 million keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, with only the non-empty ones stored in ``blocks``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from each ``key`` in ``df``. Bits are merged before the shuffle."""
        num_blocks = min(max_blocks, max(1, math.ceil(df.count() / KEYS_PER_BLOCK)))
        block, masks = _block_and_bits(col("hash"), num_blocks)
        words = (bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks))
        hashed = df.select(xxhash64(key).alias("hash"))
        return cls(hashed.groupBy(block.alias("block")).agg(*words), num_blocks)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""
        return self._probe(df, key, "semi")

    def certain_misses(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return self._probe(df, key, "anti")

    def _probe(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        hashed = df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        block, masks = _block_and_bits(col("hash"), self.size)
        bit_checks = (
            col(f"word_{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        )
        join_condition = reduce(and_, bit_checks, block == col("block"))
        return hashed.join(broadcast(self.blocks), join_condition, how).select("row.*")


def _block_and_bits(key_hash: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a hash's block index and one bitmask per word, each derived from six hash bits."""
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    masks = [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return pmod(xxhash64(key_hash), lit(num_blocks)), masks
