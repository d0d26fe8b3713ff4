"""An open-addressing hash table of word spans that compares bytes on every hit to rule out collisions."""

from __future__ import annotations

import numpy as np

from duesight.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    HashedWords,
    eight_byte_view,
    mix64,
    concat_ranges,
)

_EMPTY_SLOT = -1


def assign_word_ids(words: HashedWords) -> np.ndarray:
    """Map each word to the index of a representative shared by all equal words in the same text.

    All words are inserted at once with vectorized linear probing. Equal words probe the same slots in
    the same iterations, so they always resolve to the same representative.
    """
    hashes = mix64(words.values + words.rows.view(np.uint64) * GOLDEN_RATIO_64).view(
        np.int64
    )
    table = np.full(2 << len(hashes).bit_length(), _EMPTY_SLOT)
    data_u64 = eight_byte_view(words.data)
    ids = np.empty(len(hashes), dtype=np.int64)
    pending = np.arange(len(hashes))
    slots = hashes & len(table) - 1
    while len(pending):
        is_empty = table[slots] == _EMPTY_SLOT
        table[slots[is_empty]] = pending[is_empty]
        ids[pending] = stored_ids = table[slots]
        is_resolved = stored_ids == pending
        hits = np.flatnonzero(~is_resolved & (hashes[stored_ids] == hashes[pending]))
        is_resolved[hits] = _is_same_word(
            words, data_u64, pending[hits], stored_ids[hits]
        )
        pending = pending[~is_resolved]
        slots = slots[~is_resolved] + 1 & len(table) - 1
    return ids


def _is_same_word(
    words: HashedWords, data_u64: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the word pairs that have identical bytes and belong to the same text."""
    starts = words.starts[left]
    start_deltas = words.starts[right] - words.starts[left]
    lengths = words.ends[left] - starts
    is_equal = (words.rows[left] == words.rows[right]) & (
        words.ends[right] - words.ends[left] == start_deltas
    )

    def chunks_differ(
        pairs: np.ndarray | slice, byte_offset: np.ndarray | int
    ) -> np.ndarray:
        positions = starts[pairs] + byte_offset
        byte_masks = LOW_BYTE_MASKS.take(lengths[pairs] - byte_offset, mode="clip")
        return (
            data_u64[positions] ^ data_u64[positions + start_deltas[pairs]]
        ) & byte_masks != 0

    is_equal &= ~chunks_differ(slice(None), 0)
    long_pairs = np.flatnonzero(is_equal & (lengths > 8))
    extra_chunks = (lengths[long_pairs] - 1) >> 3
    pairs = long_pairs.repeat(extra_chunks)
    is_equal[pairs[chunks_differ(pairs, concat_ranges(1, extra_chunks) << 3)]] = False
    return is_equal
