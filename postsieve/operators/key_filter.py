"""A split-block Bloom filter for arbitrary keys, stored as a DataFrame.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. Each block is a
row, so the filter is built with an aggregation and probed with a join.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = tuple(f"word_{position}" for position in range(8))


def build_filter(df: DataFrame, key: Column, n_blocks: int) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block: its `block` index and its words."""
    words = (
        F.bit_or(_bit_mask(key, position)).alias(word)
        for position, word in enumerate(WORDS)
    )
    return df.groupBy(block_index(key, n_blocks).alias("block")).agg(*words)


def block_index(key: Column, n_blocks: int) -> Column:
    """Return the index of the block that `key` hashes to."""
    return F.pmod(F.xxhash64(F.lit("block"), key), n_blocks)


def might_contain(words: Iterable[Column], key: Column) -> Column:
    """Test `key` against the words of its block. False means it was definitely never added."""
    return reduce(
        and_, (word.bitwiseAND(_bit_mask(key, i)) != 0 for i, word in enumerate(words))
    )


def _bit_mask(key: Column, position: int) -> Column:
    """Return the key's single-bit mask for a word. Each word uses a separate six hash bits."""
    bit_index = F.shiftright(F.xxhash64(F.lit("bits"), key), 6 * position).bitwiseAND(
        63
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
