"""A blocked Bloom filter stored as a bounded-size DataFrame and probed with joins.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe reads one cache
line (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The
filter has at most ``max_blocks`` rows, so it is safe to broadcast. Overfilling it only raises the
false positive rate; it never produces false negatives.
"""

import functools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BLOCKS = 2**19

_BLOCK_BITS = 512
# For each word of a block, the offset of the six hash bits that select which bit to set.
_SHIFTS = range(16, 64, 6)


class BloomFilter:
    """Approximate membership filter over a DataFrame's keys, given as 64-bit hashes.

    The input is counted eagerly and re-read by every job that uses the filter.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_hash: Column,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ):
        self._n_blocks = min(max_blocks, 1 + rows.count() * bits_per_key // _BLOCK_BITS)
        key = F.col("key")
        self._blocks = (
            rows.select(key_hash.alias("key"))
            .groupBy(F.pmod(key, self._n_blocks).alias("bloom_block"))
            .agg(
                *(
                    F.bit_or(_bit_mask(key, shift)).alias(f"bloom_word_{shift}")
                    for shift in _SHIFTS
                )
            )
        )

    def possible(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return rows.join(F.broadcast(self._blocks), self._holds(key_hash), "left_semi")

    def absent(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the set (the complement of `possible`)."""
        return rows.join(F.broadcast(self._blocks), self._holds(key_hash), "left_anti")

    def bits(self) -> "BloomBits":
        """Collect the filter into an array, for tasks that probe too many keys to emit as rows."""
        blocks, *words = (
            column.to_numpy() for column in self._blocks.toArrow().columns
        )
        bitset = np.zeros((len(words), self._n_blocks), np.int64)
        bitset[:, blocks] = words
        return BloomBits(bitset)

    def _holds(self, key: Column) -> Column:
        block, *words = (self._blocks[name] for name in self._blocks.columns)
        checks = (
            word.bitwiseAND(_bit_mask(key, shift)) != 0
            for word, shift in zip(words, _SHIFTS)
        )
        return functools.reduce(
            operator.and_, checks, block == F.pmod(key, self._n_blocks)
        )


@dataclass(frozen=True)
class BloomBits:
    """An in-memory `BloomFilter`, indexed by word and block."""

    words: np.ndarray

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        blocks = hashes % self.words.shape[1]
        for word, shift in zip(self.words, _SHIFTS):
            hits = np.flatnonzero(word[blocks] >> (hashes >> shift & 63) & 1)
            candidates = candidates[hits]
            blocks = blocks[hits]
            hashes = hashes[hits]
        return candidates


def _bit_mask(key: Column, shift: int) -> Column:
    bit_index = F.shiftright(key, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
