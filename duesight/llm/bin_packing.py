"""Best-fit decreasing bin packing, with lower bounds that can prove a packing optimal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STAIRCASE_STEPS = 10
_THRESHOLDS = 512


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Ties keep their input order."""
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    bin_count = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = bin_count
            bin_count = bin_count + 1
        bins[item], offsets[item] = bin_index, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bins, dtype=np.int64), np.array(offsets, dtype=np.int64)


@dataclass(frozen=True)
class DualFeasibleFunction:
    """A rescaling of item sizes that keeps every feasible packing feasible.

    Sizes below ``threshold`` map to 0 and sizes above ``capacity - threshold`` map to ``capacity``.
    If ``steps`` is nonzero, a step function with that many steps then rounds the result down. See
    Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001.
    """

    capacity: int
    threshold: int = 0
    steps: int = 0

    @classmethod
    def strongest(
        cls, sizes: np.ndarray, counts: np.ndarray, capacity: int
    ) -> DualFeasibleFunction:
        """Return the function with the tightest lower bound, preferring the simplest on ties."""
        thresholds = np.unique(
            np.linspace(0, capacity // 2, _THRESHOLDS + 1, dtype=int)
        ).tolist()
        candidates = (
            cls(capacity, threshold, steps)
            for steps in range(_STAIRCASE_STEPS + 1)
            for threshold in thresholds
        )
        return max(candidates, key=lambda candidate: candidate.bound(sizes, counts))

    def bound(self, sizes: np.ndarray, counts: np.ndarray | int = 1) -> int:
        """Return a lower bound on the bins needed to pack ``counts`` items of each of ``sizes``."""
        scaled = np.where(sizes > self.capacity - self.threshold, self.capacity, sizes)
        scaled[sizes < self.threshold] = 0
        if self.steps:
            step_index, remainder = np.divmod(scaled * (self.steps + 1), self.capacity)
            scaled = np.where(
                remainder == 0, scaled * self.steps, step_index * self.capacity
            )
        return int(-(-(scaled * counts).sum() // (self.capacity * max(self.steps, 1))))
