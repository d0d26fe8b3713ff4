"""Compute exact one-to-many set intersection sizes efficiently, even for near-duplicate sets."""

from __future__ import annotations

import numpy as np

from duesight.llm.arrays import RaggedArray, concat_ranges


class SetIndex:
    """An inverted index of each set's symmetric difference from the consensus (majority) set.

    XORing two sets with any third set preserves their symmetric difference. Near-duplicates differ
    little from the consensus, so the index stays small although nearly every element is in nearly every set.
    """

    def __init__(self, sets: RaggedArray):
        elements, counts = np.unique(sets.values, return_counts=True)
        self._consensus = elements[2 * counts > len(sets)]
        differences = RaggedArray.of_arrays([self._difference(row) for row in sets])
        order = np.argsort(differences.values)
        self._elements = differences.values[order]
        self._owners = differences.rows[order]
        self._sizes = sets.lengths
        self._difference_sizes = differences.lengths

    def intersection_sizes(self, elements: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with ``elements``, which must be distinct."""
        difference = self._difference(elements)
        starts, ends = (
            np.searchsorted(self._elements, difference, side)
            for side in ("left", "right")
        )
        shared_counts = np.bincount(
            self._owners[concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        distances = len(difference) + self._difference_sizes - 2 * shared_counts
        return (len(elements) + self._sizes - distances) // 2

    def _difference(self, elements: np.ndarray) -> np.ndarray:
        return np.setxor1d(elements, self._consensus, assume_unique=True)
