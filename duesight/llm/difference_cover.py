"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

from __future__ import annotations

import numpy as np

from duesight.llm.arrays import run_starts

_KEY_BITS = 63


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``symbols`` (non-negative integers)."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, dtype=np.int64)
    text[:size] = symbols
    text[:size] += 1
    sample, is_mod1 = _sort_sample(text, size)
    return _merge_remaining(text, size, sample, is_mod1)


def _sort_sample(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions 1 and 2 modulo 3 in suffix order, and a mask of those that are 1 modulo 3.

    The mod-1 class may include the empty suffix, so that it always ends in a unique triple.
    """
    mod1_count = (size + 2) // 3
    sample = np.concatenate([np.arange(1, 3 * mod1_count, 3), np.arange(2, size, 3)])
    triples = [text[offset:][sample] for offset in range(3)]
    order = _radix_argsort(triples)
    triple_ranks = np.cumsum(run_starts(*(column[order] for column in triples))) - 1
    if triple_ranks[-1] < len(sample) - 1:
        reduced_text = np.empty_like(triple_ranks)
        reduced_text[order] = triple_ranks
        order = build_suffix_array(reduced_text)
    return sample[order], order < mod1_count


def _merge_remaining(
    text: np.ndarray, size: int, sample: np.ndarray, is_mod1: np.ndarray
) -> np.ndarray:
    """Sort the positions 0 modulo 3 and merge them into the sorted ``sample``.

    Suffixes are compared as (first symbol, rank of the next suffix) pairs.
    """
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    mod0 = mod1 - 1
    mod0 = mod0[_radix_argsort([text[mod0]])]
    rank = np.zeros(size + 2, dtype=np.int64)

    def count_smaller_than_mod0(others: np.ndarray) -> np.ndarray:
        sort_keys = [
            text[positions] << 32 | rank[1:][positions] for positions in (others, mod0)
        ]
        return np.searchsorted(*sort_keys)

    rank[sample] = np.arange(1, len(sample) + 1)
    smaller_mod1_counts = count_smaller_than_mod0(mod1)
    # Rank mod-0 and mod-1 suffixes together, as they follow the mod-2 and mod-0 ones compared next.
    rank[mod1] = np.arange(2, 2 * len(mod1) + 2, 2)
    rank[mod0] = 2 * smaller_mod1_counts + 1
    merge_indices = (
        smaller_mod1_counts + count_smaller_than_mod0(mod2) + np.arange(len(mod0))
    )

    merged = np.full(len(sample) + len(mod0), -1, dtype=np.int64)
    merged[merge_indices] = mod0
    merged[merged < 0] = sample
    return merged[len(merged) - size :]


def _radix_argsort(columns: list[np.ndarray]) -> np.ndarray:
    """Radix sort the row indices, packing as many ``columns`` as fit into one key per pass."""
    row_count = len(columns[0])
    index_bits = row_count.bit_length()
    column_bits = max(int(column.max()) for column in columns).bit_length() or 1
    columns_per_pass = (_KEY_BITS - index_bits) // column_bits
    order = None
    for end in range(len(columns), 0, -columns_per_pass):
        keys = 0
        for column in columns[max(end - columns_per_pass, 0) : end]:
            keys = keys << column_bits | (column if order is None else column[order])
        pass_order = np.sort(keys << index_bits | np.arange(row_count)) & (
            (1 << index_bits) - 1
        )
        order = pass_order if order is None else order[pass_order]
    return order
