"""A blocked Bloom filter that is built and probed with SQL functions only.

A key hashes to one block of eight 64-bit words, the size of a cache line, and sets one bit in each
word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter
is a table with one row per block, so a probe is one lookup and eight bit tests.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.relational import aggregate, with_columns
from duesight.scratch import Scratch

WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``block_count`` blocks. Only non-empty blocks are stored in ``blocks``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_bytes: int = 64 << 20,
    ) -> BlockedBloomFilter:
        """Build a filter on column ``key``. The false positive rate is about 0.1% at 16 bits per key.

        The size is capped at ``max_bytes`` so the filter can be broadcast. Beyond that, more keys
        only raise the false positive rate.
        """
        target_blocks = ceil(keys_df.count() * bits_per_key / BLOCK_BITS)
        block_count = max(min(target_blocks, max_bytes * 8 // BLOCK_BITS), 1)
        word_aggs = {word: f"bit_or({mask})" for word, mask in _bit_masks().items()}
        blocks_df = aggregate(
            _with_bloom_hashes(keys_df, key, block_count), ["bloom_block"], **word_aggs
        )
        return cls(
            Scratch(keys_df.sparkSession).save(blocks_df, "bloom-filter"), block_count
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if ``key`` is null or not in the filter."""
        hashed_df = _with_bloom_hashes(df, key, self.block_count)
        all_bits_set = " AND ".join(
            f"{word} & {mask} <> 0" for word, mask in _bit_masks().items()
        )
        joined_df = hashed_df.join(F.broadcast(self.blocks), "bloom_block", "left")
        flagged_df = with_columns(
            joined_df,
            **{output_col: f"coalesce({key} IS NOT NULL AND {all_bits_set}, false)"},
        )
        return flagged_df.select(*df.columns, output_col)


def _with_bloom_hashes(df: DataFrame, key: str, block_count: int) -> DataFrame:
    return with_columns(
        df,
        bloom_block=f"pmod(xxhash64(0, {key}), {block_count})",
        bloom_bits=f"xxhash64(1, {key})",
    )


def _bit_masks() -> dict[str, str]:
    return {
        word: f"shiftleft(1L, cast(shiftright(bloom_bits, {6 * index}) & 63 AS int))"
        for index, word in enumerate(WORD_COLUMNS)
    }
