"""Re-Pair grammar compression (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new nonterminal. A
replacement never creates a pair more frequent than the pairs it removes. A pair that outranks every
overlapping pair is therefore guaranteed to be replaced intact, so one round can replace all such pairs
at once. Pairs that occur only once are replaced last, reducing each text to a single start symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from duesight.llm.arrays import RaggedArray, lengths_to_bounds


@dataclass(frozen=True)
class Nonterminals:
    """The grammar rules created in one round. Rule ``i`` expands to ``lengths[i]`` terminals, of which
    ``left_lengths[i]`` come from its left symbol. Row ``i`` of ``positions`` lists where it occurs.
    """

    positions: RaggedArray
    left_lengths: np.ndarray
    lengths: np.ndarray


def re_pair(texts: RaggedArray) -> Iterator[Nonterminals]:
    """Build one grammar for all ``texts`` of small non-negative integers, yielding its rules bottom-up.

    No rule spans multiple texts. Each boundary between adjacent terminals of a text is the split point
    of exactly one occurrence of one rule.
    """
    symbols = texts.values.astype(np.int64)
    offsets = np.arange(len(texts.values) + 1)
    alphabet_size = int(symbols.max(initial=0)) + 1
    is_interior = np.ones(len(offsets), dtype=bool)
    is_interior[texts.bounds] = False
    while len(positions := np.flatnonzero(is_interior[offsets[1:]])):
        _, pair_ids = np.unique(
            symbols[positions] * alphabet_size + symbols[positions + 1],
            return_inverse=True,
        )
        is_replaceable = _replaceable_mask(positions, pair_ids)
        order = np.argsort(pair_ids[is_replaceable])
        positions = positions[is_replaceable][order]
        counts = np.unique_counts(pair_ids[is_replaceable]).counts
        bounds = lengths_to_bounds(counts)
        first = positions[bounds[:-1]]
        left_lengths = offsets[first + 1] - offsets[first]
        lengths = offsets[first + 2] - offsets[first]
        yield Nonterminals(
            RaggedArray(offsets[positions], bounds), left_lengths, lengths
        )

        symbols[positions] = np.repeat(
            np.arange(alphabet_size, alphabet_size + len(counts)), counts
        )
        alphabet_size += len(counts)
        symbols = np.delete(symbols, positions + 1)
        offsets = np.delete(offsets, positions + 1)


def _replaceable_mask(positions: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that outrank every pair they overlap. ``positions`` must be ascending."""
    overlaps_next = np.diff(positions) == 1
    equals_next = pair_ids[1:] == pair_ids[:-1]
    # In a run of identical symbols, only every second pair can be replaced.
    indices = np.arange(len(pair_ids))
    run_start_idx = np.maximum.accumulate(
        indices * np.append(True, ~(overlaps_next & equals_next))
    )
    is_eligible = (indices - run_start_idx) & 1 == 0

    counts = np.bincount(pair_ids[is_eligible])
    # Random tie-breaking lets each round replace about a third of equally frequent adjacent pairs.
    ranks = (counts * len(counts) + np.random.default_rng(0).permutation(len(counts)))[
        pair_ids
    ]
    conflict_idx = np.flatnonzero(overlaps_next & ~equals_next)
    is_outranked = np.zeros(len(counts), dtype=bool)
    is_outranked[
        pair_ids[conflict_idx + (ranks[conflict_idx] > ranks[conflict_idx + 1])]
    ] = True
    return is_eligible & ~is_outranked[pair_ids]
