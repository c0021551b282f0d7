"""A blocked Bloom filter implemented entirely with DataFrame operations."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import unique_column_name
from tillroll.runtime import materialize

# Number of 64-bit words per block (one cache line). A key sets one bit in each word of a single block.
BLOCK_WORDS = 8
BITS_PER_KEY = 16
# Caps the broadcast bit array at 32 MB. Exceeding 16 million keys only raises the false positive rate.
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as one (``block``, ``words``) row per non-empty block, out of ``size`` total blocks."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter from ``key_col``. Scans ``df`` twice."""
        num_blocks = min(
            max(math.ceil(df.count() * bits_per_key / (64 * BLOCK_WORDS)), 1),
            MAX_BLOCKS,
        )
        words = F.array([F.bit_or(mask) for mask in _bits(F.col(key_col))]).alias(
            "words"
        )
        return cls(
            materialize(
                df.groupBy(F.pmod(F.xxhash64(key_col), num_blocks).alias("block")).agg(
                    words
                )
            ),
            num_blocks,
        )

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling either."""
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        blocks = F.broadcast(self.blocks.toDF(block_col, words_col))
        joined = df.withColumn(block_col, F.pmod(F.xxhash64(key_col), self.size)).join(
            blocks, block_col, "left"
        )
        bit_checks = (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bits(F.col(key_col)))
        )
        might_contain = reduce(and_, bit_checks).eqNullSafe(True)
        return joined.filter(might_contain).drop(block_col, words_col), joined.filter(
            ~might_contain
        ).drop(block_col, words_col)


def _bits(key: Column) -> list[Column]:
    """Return a single-bit mask for each word in the key's block, each derived from six bits of a second hash."""
    second_hash = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    )
    return [F.call_function("shiftleft", one, pos) for pos in bit_positions]
