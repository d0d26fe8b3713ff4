"""Remove all occurrences of long repeated word sequences using prefix-partitioned suffix trees.

1. Extract suffixes from the candidate passages (see ``repeats``). Each suffix is represented by its
   *path*: the hashes of its prefixes, at a few lengths up to the window and at every length beyond it.
2. Partition the suffixes by a short prefix. If a group is too large for one task's memory, extend its
   prefix until it fits (Mansour et al., "ERA", 2011).
3. Build each group's subtree in a task. An internal node at least one window deep whose leaves have
   different preceding words is a maximal repeat of the passages, and its leaves are the occurrences.

A window-length prefix that still exceeds the group size limit is a repeat above all subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    HashedWords,
    lengths_to_bounds,
    spans_to_mask,
    mix64,
    concat_ranges,
    flatten_struct_lists,
)
from duesight.llm.frames import ColumnPassthrough, join_counts, count_by_key, require
from duesight.llm.repeats import (
    SAME_LEAD_EXPR,
    SPANS_TYPE,
    remove_spans,
    chunk_distinct_texts,
    find_candidate_runs,
    with_spans,
    word_chunks,
)
from duesight.llm.runtime import (
    map_partitions,
    map_texts,
    make_text_udf,
    rebatch_by_key,
)
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.scratch import Scratch

_TREE_BYTES = 2 << 20
_SUFFIX_KEY = ["text_no", "start"]
_NO_WORD = 0


def remove_repeated_words(
    documents: DataFrame, min_words: int = 35, group_suffixes: int = 20_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Repeats are
    detected in the original texts; occurrences may be in the same document and may overlap. Adds
    ``n_words``, ``kept_text`` (the remaining words joined by single spaces) and ``removed`` (the
    maximal removed ranges as half-open spans of word indices).

    Rows with the same id and text count as one document and get the same result; all null ids are
    treated as equal. No words are removed from null, empty or short texts.

    ``group_suffixes`` caps the number of leaves per subtree. It bounds task memory and does not affect
    the result.
    """
    require(min_words > 1, "min_words must be at least 2")
    require(group_suffixes > 0, "group_suffixes must be positive")
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    scratch = Scratch(documents.sparkSession)
    texts = chunk_distinct_texts(passthrough.rows, word_chunks(min_words), scratch)
    runs = find_candidate_runs(
        texts, HashedWords.of, min_words, scratch, same_lead=SAME_LEAD_EXPR
    )
    runs = aggregate(
        runs, ["text_no"], runs="collect_list(struct(first, last, same_lead))"
    )
    runs = scratch.save(runs, "runs")
    passages = scratch.save(
        _extract_passages(texts.join(runs, "text_no"), min_words), "passages"
    )
    first_copies = scratch.save(texts.drop("text"), "first-copies")
    scratch.release(texts, runs)
    repeats = _find_maximal_repeats(
        passages, _PrefixLengths(min_words), group_suffixes, scratch
    )
    spans = scratch.conclude(repeats, "spans", keep=first_copies)

    remove_repeats_udf = make_text_udf(
        documents.sparkSession,
        partial(_remove_repeats, window=min_words),
        f"struct<n_words: long, kept: string, removed: {SPANS_TYPE}>",
    )
    annotated = with_spans(passthrough.rows, first_copies, spans)
    result = annotated.withColumn(
        "cut", remove_repeats_udf("text", "spans", F.expr("coalesce(copied, true)"))
    )
    return passthrough.finish(
        result, n_words="cut.n_words", kept_text="cut.kept", removed="cut.removed"
    )


@dataclass(frozen=True)
class _PrefixLengths:
    """The prefix lengths at which a suffix is hashed."""

    window: int

    @property
    def head(self) -> list[int]:
        """Prefix lengths up to the window. A few suffice because shallower branching is irrelevant."""
        return sorted({max(self.window >> shift, 1) for shift in range(4)})

    @property
    def skipped_words(self) -> int:
        """The word count minus the path length, for suffixes at least one window long."""
        return self.window - len(self.head)

    def of(
        self, word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Compute the prefix-hash paths of the suffixes given by ``starts`` and ``lengths``, in words."""
        prefix_hashes = []
        prefix_hash = np.zeros(len(starts), dtype=np.uint64)
        head_lengths = self.head
        for length in range(1, lengths.max(initial=self.window) + 1):
            prefix_hash = mix64(
                prefix_hash * GOLDEN_RATIO_64
                + word_hashes.take(starts + length - 1, mode="clip")
            )
            if length > self.window or length in head_lengths:
                prefix_hashes.append(prefix_hash)
        depths = lengths - self.skipped_words
        matrix = np.column_stack(prefix_hashes).view(np.int64)
        return RaggedArray(
            matrix[np.arange(len(prefix_hashes)) < depths[:, None]],
            lengths_to_bounds(depths),
        )


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    """Trim each chunk to the words covered by its ``runs`` and add each run's ``offset`` in the result.

    Also converts each run's ``first`` and ``last`` to word indices in the full text.
    """

    def trim_to_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = HashedWords.of(batch["text"])
        row_indices, runs = flatten_struct_lists(batch["runs"])
        first, last = (
            words.bounds[row_indices] + runs[field] for field in ("first", "last")
        )
        covered_indices = np.flatnonzero(
            spans_to_mask(len(words.values), first, last + window)
        )
        covered_by_row = RaggedArray(
            covered_indices, np.searchsorted(covered_indices, words.bounds)
        )
        runs["offset"] = (
            np.searchsorted(covered_indices, first) - covered_by_row.bounds[row_indices]
        ).astype(np.int32)
        runs |= {
            field: runs[field] + batch["symbol_no"].to_numpy()[row_indices]
            for field in ("first", "last")
        }
        run_structs = pa.StructArray.from_arrays(list(runs.values()), list(runs))
        return pa.record_batch(
            {
                "text_no": batch["text_no"],
                "text": words.joined(covered_by_row),
                "runs": RaggedArray.of_rows(
                    run_structs, row_indices, len(batch)
                ).to_lists(),
            }
        )

    run_type = "struct<first: int, last: int, same_lead: boolean, offset: int>"
    return map_texts(
        texts, trim_to_runs, f"text_no long, text string, runs array<{run_type}>"
    )


def _extract_suffixes(batch: pa.RecordBatch, paths: _PrefixLengths) -> pa.RecordBatch:
    """Extract each run's suffixes of at least one window, with the preceding word's hash in ``before``.

    If ``same_lead`` holds for an anchor's runs, every match between them extends left to their first
    suffixes. Later suffixes cannot start a maximal repeat and are skipped.
    """
    words = HashedWords.of(batch["text"])
    row_indices, runs = flatten_struct_lists(batch["runs"])
    extra_words = runs["last"] - runs["first"]
    suffix_counts = np.where(runs["same_lead"], 1, extra_words + 1)
    run_indices = np.repeat(np.arange(len(row_indices)), suffix_counts)
    suffix_offsets = concat_ranges(0, suffix_counts)
    starts = (words.bounds[row_indices] + runs["offset"])[run_indices] + suffix_offsets
    return pa.record_batch(
        {
            "text_no": batch["text_no"].take(row_indices[run_indices]),
            "start": (runs["first"][run_indices] + suffix_offsets).astype(np.int32),
            "before": np.where(
                suffix_offsets > 0, words.values.view(np.int64)[starts - 1], _NO_WORD
            ),
            "path": paths.of(
                words.values,
                starts,
                paths.window + extra_words[run_indices] - suffix_offsets,
            ).to_lists(),
        }
    )


def _find_maximal_repeats(
    passages: DataFrame, paths: _PrefixLengths, group_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Return the word span (``text_no``, ``start``, ``end``) of each occurrence of a maximal repeat."""
    suffixes = map_texts(
        passages,
        partial(_extract_suffixes, paths=paths),
        "text_no long, start int, before long, path array<long>",
    )
    grouped, hot_prefix_depths = _partition_by_prefix(suffixes, group_suffixes, scratch)
    leaves = map_partitions(
        grouped.repartition("prefix").sortWithinPartitions("prefix"),
        partial(_search_subtrees, min_depth=len(paths.head)),
        "text_no long, start int, depth int",
    )
    occurrences = union_by_name(
        [leaves, hot_prefix_depths.filter(f"depth >= {len(paths.head)}")]
    )
    return project(
        occurrences, *_SUFFIX_KEY, end=f"start + depth + {paths.skipped_words}"
    )


def _partition_by_prefix(
    suffixes: DataFrame, max_group_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Assign each suffix its shortest ``prefix`` shared by at most ``max_group_size`` suffixes.

    Prefixes over that limit are hot keys. Returns the suffixes that were assigned a prefix and, for
    those whose shortest prefix is hot, the ``depth`` of their longest hot prefix.
    """

    def find_hot_prefixes(df: DataFrame) -> DataFrame:
        return scratch.save(
            count_by_key(df, "prefix").filter(f"weight > {max_group_size}"), "prefixes"
        )

    def join_on_prefix(df: DataFrame, prefixes: DataFrame, how: str) -> DataFrame:
        return join_counts(df, prefixes, "prefix", salt=", ".join(_SUFFIX_KEY), how=how)

    with_root_prefix = with_columns(suffixes, prefix="path[0]")
    hot_roots = find_hot_prefixes(with_root_prefix)
    skewed = scratch.save(
        join_on_prefix(with_root_prefix, hot_roots, "left_semi").drop("prefix"),
        "suffixes",
    )

    exploded = skewed.selectExpr(*_SUFFIX_KEY, "posexplode(path) AS (depth, prefix)")
    within_limit = join_on_prefix(exploded, find_hot_prefixes(exploded), "left_anti")
    assignments = aggregate(
        within_limit, _SUFFIX_KEY, prefix="min_by(prefix, depth)", depth="min(depth)"
    )
    extended = skewed.join(assignments, _SUFFIX_KEY, "left")
    grouped = [
        join_on_prefix(with_root_prefix, hot_roots, "left_anti"),
        extended.dropna().drop("depth"),
    ]
    return union_by_name(grouped), project(
        extended, *_SUFFIX_KEY, depth="coalesce(depth, size(path))"
    )


@dataclass(frozen=True)
class SubTree:
    """A compressed trie of paths, restricted to nodes of at least a minimum depth.

    ``leaves`` holds the path indices in sorted order. Internal node ``i`` has string depth ``depths[i]``
    and covers the leaves from ``firsts[i]`` to ``lasts[i]``, inclusive.
    """

    leaves: np.ndarray
    depths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def build(cls, paths: RaggedArray, min_depth: int) -> SubTree:
        """Sort the paths and derive each depth's nodes from the longest common prefix (LCP) array."""
        leaves = pc.sort_indices(paths.to_binary()).to_numpy()
        lcp = cls._branching_depths(paths, leaves)
        nodes = [np.empty((3, 0), dtype=np.int64)]
        for depth in np.unique(lcp[lcp >= min_depth]):
            boundaries = np.flatnonzero(
                np.diff(lcp >= depth, prepend=False, append=False)
            )
            firsts, lasts = boundaries[::2], boundaries[1::2]
            cumulative_branches = lengths_to_bounds(lcp == depth)
            level = np.stack([np.full(len(firsts), depth), firsts, lasts])
            nodes.append(
                level[:, cumulative_branches[lasts] > cumulative_branches[firsts]]
            )
        return cls(leaves, *np.concatenate(nodes, axis=1))

    @staticmethod
    def _branching_depths(paths: RaggedArray, leaves: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(paths), paths.lengths.max()), dtype=paths.values.dtype)
        matrix[np.arange(matrix.shape[1]) < paths.lengths[:, None]] = paths.values
        matrix = matrix[leaves]
        lengths = paths.lengths[leaves]
        lcp = np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1).sum(axis=1)
        return np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))

    def longest_maximal_repeats(self, prev_words: np.ndarray) -> np.ndarray:
        """Return the depth of each path's deepest left-maximal node, or 0 if it has none."""
        prev_words = prev_words[self.leaves]
        cumulative_changes = lengths_to_bounds(
            (prev_words[1:] != prev_words[:-1]) | (prev_words[1:] == _NO_WORD)
        )
        is_maximal = cumulative_changes[self.lasts] > cumulative_changes[self.firsts]
        leaf_counts = (self.lasts - self.firsts + 1)[is_maximal]
        max_depths = np.zeros(len(prev_words), dtype=np.int64)
        descendants = self.leaves[concat_ranges(self.firsts[is_maximal], leaf_counts)]
        np.maximum.at(
            max_depths, descendants, np.repeat(self.depths[is_maximal], leaf_counts)
        )
        return max_depths


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], min_depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "prefix", _TREE_BYTES):
        tree = SubTree.build(RaggedArray.of_lists(batch["path"]), min_depth)
        depth = tree.longest_maximal_repeats(batch["before"].to_numpy()).astype(
            np.int32
        )
        yield batch.select(_SUFFIX_KEY).append_column("depth", pa.array(depth)).filter(
            depth > 0
        )


def _remove_repeats(
    text: pa.Array, spans: pa.Array, copied: pa.Array, window: int
) -> pa.Array:
    words = HashedWords.of(text)
    remove_all = copied.to_numpy(zero_copy_only=False) & (words.lengths >= window)
    keep_mask, removed_spans = remove_spans(words, spans, remove_all)
    kept_text = words.joined(
        RaggedArray(
            np.flatnonzero(keep_mask), lengths_to_bounds(words.count(keep_mask))
        )
    )
    fields = {
        "n_words": pa.array(words.lengths),
        "kept": kept_text,
        "removed": removed_spans,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
