"""Pre- and post-processing shared by the two suffix-index searches for repeated passages.

Preprocessing: deduplicate identical texts, split long texts into chunks that overlap by one window
to bound the row size, and filter out windows that cannot repeat.
Every window is assigned an *anchor*, a substring of half its length that is chosen by content alone
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors, so a window
whose anchor occurs only once in the corpus is unique. The filter has no false negatives: a hash
collision only sends a few more windows to the index.

Post-processing: merge the spans found by the index within each chunk and join them back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    eight_byte_view,
    run_ends,
    run_starts,
    flatten_struct_lists,
    hash_windows,
)
from duesight.llm.frames import DOCUMENT_KEY, ID_ORDER, salted_join
from duesight.llm.runtime import map_texts
from duesight.llm.span_expressions import let
from duesight.operators.relational import aggregate, with_columns, project
from duesight.scratch import Scratch

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Number of windows that start in each chunk of a text.
CHUNK_WINDOWS = 8192

# Per-anchor aggregates. The minimum run location, packed as the text's hash followed by the position:
MIN_OCCURRENCE_EXPR = "min(shiftleft(xxhash64(text_no), 31) | first)"
# Whether all runs share the same prefix, from their first symbol up to the anchor:
SAME_LEAD_EXPR = "min(lead) = max(lead)"

_ANCHOR_BLOCK = 1 << 14
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def byte_chunks(window: int) -> str:
    """Build SQL that splits ``text`` into binary chunks, with each byte window in exactly one chunk."""
    starts = f"sequence(0, greatest(octet_length(data) - {window}, 0), {CHUNK_WINDOWS})"
    chunks = f"transform({starts}, start -> substring(data, start + 1, {CHUNK_WINDOWS + window - 1}))"
    return let(chunks, data="CAST(text AS BINARY)")


def word_chunks(window: int) -> str:
    """Build SQL that splits ``text`` into chunks, with each word window in exactly one chunk."""
    word_pattern = r"(?:\S++\s*+)"
    chunk_pattern = literal(
        f"(?=({word_pattern}{{1,{CHUNK_WINDOWS + window - 1}}}+)){word_pattern}{{1,{CHUNK_WINDOWS}}}+"
    )
    return f"if(octet_length(text) <= {2 * CHUNK_WINDOWS}, array(text), regexp_extract_all(text, {chunk_pattern}, 1))"


def chunk_distinct_texts(
    documents: DataFrame, chunks_expr: str, scratch: Scratch
) -> DataFrame:
    """Deduplicate texts and split them into one row per chunk using ``chunks_expr``.

    Each row has the chunk's ``text``, a unique ``text_no``, its starting offset ``symbol_no``, the key
    of the first document with that text, and a ``copied`` flag set if another document duplicates it.
    """
    texts = project(documents, id_order=ID_ORDER, text="coalesce(text, '')")
    deduplicated = aggregate(
        texts,
        ["unhex(sha2(text, 256)) AS digest"],
        id_order="min(id_order)",
        copied="min(id_order) < max(id_order)",
        text="any_value(text)",
    )
    chunked = with_columns(
        deduplicated, text_hash=DOCUMENT_KEY["text_hash"]
    ).selectExpr(
        *DOCUMENT_KEY, "copied", f"posexplode({chunks_expr}) AS (symbol_no, text)"
    )
    numbered = with_columns(
        chunked,
        symbol_no=f"symbol_no * {CHUNK_WINDOWS}",
        text_no="monotonically_increasing_id()",
    )
    return scratch.save(numbered, "texts")


def find_candidate_runs(
    texts: DataFrame,
    symbols_of: Callable[[pa.Array], RaggedArray],
    window: int,
    scratch: Scratch,
    **anchor_aggregates: str,
) -> DataFrame:
    """Find windows that may repeat, grouped into consecutive runs that share one anchor occurrence.

    A run's windows start at symbols ``first`` through ``last`` of text ``text_no``. ``weight`` is the
    number of runs with the same anchor, and ``anchor_aggregates`` are extra aggregates over those runs.
    """
    runs = map_texts(
        texts.select("text_no", "text"),
        partial(_find_anchor_runs, symbols_of=symbols_of, window=window),
        "anchor long, lead long, text_no long, first int, last int",
    )
    anchors = aggregate(runs, ["anchor"], weight="count(*)", **anchor_aggregates)
    repeated_anchors = scratch.save(anchors.filter("weight > 1"), "anchors")
    # Most runs have no match, so use a shuffle hash join to avoid sorting them.
    return salted_join(
        runs,
        repeated_anchors,
        "anchor",
        weights=repeated_anchors,
        salt="text_no, first",
        hint="shuffle_hash",
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, symbols_of: Callable[[pa.Array], RaggedArray], window: int
) -> pa.RecordBatch:
    symbols = symbols_of(batch["text"])
    max_lead_length = window // 2
    starts = symbols.window_starts(window)
    minimizers = _find_minimizers(
        symbols.values, max_lead_length + 1, window - max_lead_length
    )[starts]
    is_run_start = run_starts(minimizers)
    first = starts[is_run_start]
    last = starts[run_ends(is_run_start)]
    anchor_pos = minimizers[is_run_start]
    anchor_hash = hash_windows(symbols.values, anchor_pos, window - max_lead_length)
    lead_hash = hash_windows(symbols.values, first, max_lead_length)
    row = symbols.row_at(first)
    return pa.record_batch(
        {
            "anchor": anchor_hash.view(np.int64),
            "lead": lead_hash.view(np.int64) ^ (anchor_pos - first),
            "text_no": batch["text_no"].take(row),
            "first": (first - symbols.bounds[row]).astype(np.int32),
            "last": (last - symbols.bounds[row]).astype(np.int32),
        }
    )


def _find_minimizers(values: np.ndarray, width: int, anchor_length: int) -> np.ndarray:
    """Return the leftmost position with the lowest anchor prefix hash in each window of ``width`` positions."""
    prefixes = eight_byte_view(values)[: -1 : values.itemsize]
    unused_bits = np.uint64(8 * max(8 - anchor_length * values.itemsize, 0))
    minimizers = np.empty(max(len(values) - width + 1, 0), dtype=np.int64)
    for start in range(0, len(minimizers), _ANCHOR_BLOCK):
        keys = prefixes[start : start + _ANCHOR_BLOCK + width - 1] * (
            GOLDEN_RATIO_64 << unused_bits
        )
        keys &= ~_POSITION_MASK
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        covered_width = 1
        while covered_width < width:
            step = min(covered_width, width - covered_width)
            keys = np.minimum(keys[:-step], keys[step:])
            covered_width += step
        minimizers[start : start + len(keys)] = keys & _POSITION_MASK
    return minimizers


def with_spans(documents: DataFrame, texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join the merged ``spans`` and the ``copied`` flag onto the first document with each text.

    Later duplicates get a null flag, so a heavily duplicated text does not become a hot key.
    """
    endpoints = aggregate(
        spans,
        ["text_no"],
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(end))",
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    merged_starts = (
        "filter(starts, (start, place) -> (get(ends, place - 1) >= start) IS NOT TRUE)"
    )
    merged_ends = (
        "filter(ends, (stop, place) -> (get(starts, place + 1) <= stop) IS NOT TRUE)"
    )
    merged = project(
        endpoints,
        "text_no",
        spans=f"CAST(arrays_zip({merged_starts}, {merged_ends}) AS {SPANS_TYPE})",
    )
    first_occurrences = aggregate(
        texts.join(merged, "text_no", "left"),
        list(DOCUMENT_KEY),
        copied="bool_or(copied)",
        spans="flatten(collect_list(spans))",
    )
    return with_columns(documents, **DOCUMENT_KEY).join(
        first_occurrences, list(DOCUMENT_KEY), "left"
    )


def remove_spans(
    symbols: RaggedArray, spans: pa.Array, remove_all: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Remove ``spans`` from each text, or the entire text where ``remove_all`` is set.

    Returns a mask of the symbols to keep, and each text's merged removed spans.
    """
    rows, fields = flatten_struct_lists(spans)
    starts = np.concatenate(
        [symbols.bounds[rows] + fields["start"], symbols.bounds[:-1][remove_all]]
    )
    ends = np.concatenate(
        [symbols.bounds[rows] + fields["end"], symbols.bounds[1:][remove_all]]
    )
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    rows = symbols.row_at(starts)
    is_run_start = run_starts(rows)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    starts, ends, rows = (
        starts[is_run_start],
        ends[run_ends(is_run_start)],
        rows[is_run_start],
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=symbols.bounds[-1]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    offsets = [
        (endpoint - symbols.bounds[rows]).astype(np.int32)
        for endpoint in (starts, ends)
    ]
    removed_spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    return keep_mask, RaggedArray.of_rows(removed_spans, rows, len(symbols)).to_lists()
