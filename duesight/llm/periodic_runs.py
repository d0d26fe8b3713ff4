"""Find and collapse periodic runs (consecutively repeated word sequences) in text.

1. Split each text at word pairs that are too infrequent to be part of a run. Compress the remaining
   segments with Re-Pair, so a repetitive segment becomes a few nonterminals with many occurrences.
2. A run crosses the boundary between the two symbols of the lowest nonterminal that derives all of it.
   Compute the runs that cross each boundary, once per nonterminal and within its expansion.
3. Map those runs to every occurrence of the nonterminal in the derivation.
4. Merge partial runs that have the same period and overlap by at least one period into maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duesight.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    HashedWords,
    lengths_to_bounds,
    spans_to_mask,
    mix64,
    concat_ranges,
    run_ends,
    run_starts,
)
from duesight.llm.frames import ColumnPassthrough, require
from duesight.llm.re_pair import Nonterminals, re_pair
from duesight.llm.runtime import make_text_udf
from duesight.llm.word_table import assign_word_ids

RUN_TYPE = "struct<start: long, length: long, period: long>"

# Each Re-Pair round has a fixed overhead, which is amortized over the texts in a slice.
_SLICE_BYTES = 2 << 20


def find_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find the periodic runs in each text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared byte by byte. A run is a periodic word sequence that
    cannot be extended in either direction, with at least ``min_words`` words and ``min_repeats``
    repetitions of its smallest period. Runs may overlap or be nested.

    Adds ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, sorted by start and period)
    and ``collapsed_text``, which drops each run's words after its first period and joins the rest with
    single spaces. Null text is treated as empty and has no runs. Each row is processed independently,
    regardless of its id.
    """
    require(min_words > 0, "min_words must be positive")
    require(min_repeats >= 4, "min_repeats must be at least 4")
    passthrough = ColumnPassthrough(documents, "text")
    collapse_udf = make_text_udf(
        documents.sparkSession,
        partial(_collapse_runs, finder=RunFinder(min_words, min_repeats)),
        f"struct<n_words: long, runs: array<{RUN_TYPE}>, text: string>",
        _SLICE_BYTES,
    )
    runs_df = passthrough.rows.withColumn("found", collapse_udf("text"))
    return passthrough.finish(
        runs_df, n_words="found.n_words", runs="found.runs", collapsed_text="found.text"
    )


def _collapse_runs(column: pa.Array, finder: RunFinder) -> pa.Array:
    words = HashedWords.of(column)
    starts, ends, periods = finder.runs(
        RaggedArray(assign_word_ids(words), words.bounds)
    )
    row_idx = words.row_at(starts)
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[row_idx], ends - starts, periods],
        ["start", "length", "period"],
    )
    keep_idx = np.flatnonzero(~spans_to_mask(len(words.values), starts + periods, ends))
    fields = {
        "n_words": pa.array(words.lengths),
        "runs": RaggedArray.of_rows(runs, row_idx, len(words)).to_lists(),
        "text": words.joined(
            RaggedArray(keep_idx, np.searchsorted(keep_idx, words.bounds))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class RunFinder:
    """Finds periodic runs in word id sequences. Results have three rows: starts, ends and periods."""

    min_words: int
    min_repeats: int

    def runs(self, texts: RaggedArray) -> np.ndarray:
        """Return all runs as positions in ``texts.values``, sorted by start and period."""
        segments = self._repetitive_stretches(texts)
        ids = RaggedArray(texts.values[segments.values], segments.bounds)
        text = _BidirectionalText(ids.values)
        partial_runs = [
            batch for rules in re_pair(ids) for batch in self._derived_runs(rules, text)
        ]
        starts, ends, periods = _merge_overlapping_runs(
            np.concatenate([np.empty((3, 0), np.int64), *partial_runs], axis=1)
        )
        maximal_runs = np.stack(
            [segments.values[starts], segments.values[ends - 1] + 1, periods]
        )
        return maximal_runs[:, np.lexsort([periods, starts])]

    def _repetitive_stretches(self, texts: RaggedArray) -> RaggedArray:
        """Return the positions of each segment whose word pairs are all frequent enough to be in a run.

        Pairs are counted by hash bucket. Collisions are safe because they can only lengthen a segment.
        """
        ids = texts.values.view(np.uint64)
        buckets = (
            mix64(ids[:-1] * GOLDEN_RATIO_64 + ids[1:]).view(np.int64)
            & (2 << len(ids).bit_length()) - 1
        )
        is_frequent_pair = np.zeros(len(ids) + 1, dtype=bool)
        is_frequent_pair[1:-1] = np.bincount(buckets)[buckets] >= self.min_repeats - 1
        is_frequent_pair[texts.bounds] = False
        edges = np.flatnonzero(np.diff(is_frequent_pair))
        starts = edges[::2]
        lengths = edges[1::2] + 1 - edges[::2]
        is_eligible = lengths >= self.min_words
        return RaggedArray(
            concat_ranges(starts[is_eligible], lengths[is_eligible]),
            lengths_to_bounds(lengths[is_eligible]),
        )

    def _derived_runs(
        self, rules: Nonterminals, text: _BidirectionalText
    ) -> Iterator[np.ndarray]:
        """Yield the runs that cross each rule's symbol boundary, at every occurrence of the rule.

        Such a run has at least four periods, so at least two are on one side. It can therefore be found
        from a square (tandem repeat) that starts at the boundary, reading either forwards or backwards.
        """
        eligible_idx = np.flatnonzero(rules.lengths >= self.min_words)
        left = rules.left_lengths[eligible_idx]
        right = (rules.lengths - rules.left_lengths)[eligible_idx]
        boundaries = rules.positions.values[rules.positions.bounds[eligible_idx]] + left
        origins = np.concatenate([boundaries, text.mirrored(boundaries)])
        forward_limits = np.concatenate([right, left])
        backward_limits = np.concatenate([left, right])
        max_periods = np.minimum(
            forward_limits // 2, (forward_limits + backward_limits) // self.min_repeats
        )

        for origin_idx, periods, forward_lengths in text.primitive_squares(
            origins, forward_limits, max_periods
        ):
            mirrored_origins = text.mirrored(origins[origin_idx])
            backward_lengths = text.common_lengths(
                mirrored_origins,
                mirrored_origins - periods,
                backward_limits[origin_idx],
            )
            lengths = forward_lengths + backward_lengths
            is_run = (backward_lengths > 0) & (
                lengths >= np.maximum(self.min_words, self.min_repeats * periods)
            )
            rule_idx = eligible_idx[origin_idx % len(eligible_idx)]
            offsets = rules.left_lengths[rule_idx] - np.where(
                origin_idx < len(eligible_idx), backward_lengths, forward_lengths
            )
            counts = rules.positions.lengths[rule_idx] * is_run
            starts = rules.positions.values[
                concat_ranges(rules.positions.bounds[rule_idx], counts)
            ] + offsets.repeat(counts)
            yield np.stack(
                [starts, starts + lengths.repeat(counts), periods.repeat(counts)]
            )


def _merge_overlapping_runs(runs: np.ndarray) -> np.ndarray:
    """Merge runs that have the same period and overlap by at least one period."""
    starts, ends, periods = runs[:, np.lexsort([runs[0], runs[2]])]
    # Offset each period's group above the previous one so a single cumulative maximum covers all groups.
    group_offsets = periods * (ends.max(initial=0) + 1)
    ends = np.maximum.accumulate(ends + group_offsets) - group_offsets
    is_run_start = run_starts(periods)
    is_run_start[1:] |= starts[1:] + periods[1:] > ends[:-1]
    return np.stack(
        [starts[is_run_start], ends[run_ends(is_run_start)], periods[is_run_start]]
    )


class _BidirectionalText:
    """Word ids followed by a reversed copy, so that backward scans can run as forward scans."""

    def __init__(self, ids: np.ndarray):
        self._ids = np.concatenate([ids, ids[::-1]])
        self._powers = np.cumprod(np.full(len(self._ids), GOLDEN_RATIO_64))
        self._prefix_hashes = np.zeros(len(self._ids) + 1, dtype=np.uint64)
        np.cumsum(
            mix64(self._ids.view(np.uint64)) * self._powers, out=self._prefix_hashes[1:]
        )

    def mirrored(self, boundaries: np.ndarray) -> np.ndarray:
        return len(self._ids) - boundaries

    def primitive_squares(
        self, origins: np.ndarray, limits: np.ndarray, max_periods: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the origin indices, smallest periods and extents of the squares that start at ``origins``.

        An extent is how far the period holds, capped by ``limits``. Candidate periods are found by hash
        and verified against the ids, shortest first. A longer candidate whose square fits inside a
        verified extent is a multiple of the verified period, so it is skipped.
        """
        origin_idx, periods = np.repeat(
            np.arange(len(origins)), max_periods
        ), concat_ranges(1, max_periods)
        start_hash, mid_hash, end_hash = (
            self._prefix_hashes[origins[origin_idx] + n * periods] for n in range(3)
        )
        is_candidate = (mid_hash - start_hash) * self._powers[
            periods - 1
        ] == end_hash - mid_hash
        while is_candidate.any():
            origin_idx, periods = origin_idx[is_candidate], periods[is_candidate]
            is_shortest = run_starts(origin_idx)
            current_idx = origin_idx[is_shortest]
            period = periods[is_shortest]
            origin = origins[current_idx]
            extent = period + self.common_lengths(
                origin, origin + period, limits[current_idx] - period
            )
            is_square = extent >= 2 * period
            yield current_idx[is_square], period[is_square], extent[is_square]
            is_candidate = ~is_shortest & (
                2 * periods > extent[np.cumsum(is_shortest) - 1]
            )

    def common_lengths(
        self, left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of start positions, capped by ``limits``."""
        lengths = np.zeros(len(left_starts), dtype=np.int64)
        active = np.flatnonzero(limits)
        step = 16
        while len(active):
            widths = np.minimum(limits[active] - lengths[active], step)
            window_ends = lengths[active] + widths
            offsets = concat_ranges(lengths[active], widths)
            pair_idx = active.repeat(widths)
            is_mismatch = (
                self._ids[left_starts[pair_idx] + offsets]
                != self._ids[right_starts[pair_idx] + offsets]
            )
            stop_offsets = np.where(is_mismatch, offsets, window_ends.repeat(widths))
            lengths[active] = np.minimum.reduceat(
                stop_offsets, lengths_to_bounds(widths)[:-1]
            )
            active = active[
                (lengths[active] == window_ends) & (window_ends < limits[active])
            ]
            step = 2 * step
        return lengths
