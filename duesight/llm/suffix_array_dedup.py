"""Deduplicate long byte substrings across a corpus with suffix arrays, keeping the first occurrence.

Only suffixes with a long common prefix need to be sorted against each other, so the corpus's suffix
array is built as independent shards:

1. Candidate suffixes are partitioned into shards by their anchor (see ``repeats``). Anchors that are
   close together in some text share a shard, so a duplicated passage is shuffled as one unit.
2. A task sorts a shard's suffixes with the difference-cover algorithm and compares adjacent prefixes.
   In each run of equal prefixes, all but the earliest are duplicates.
3. An anchor with too many occurrences for one shard is split across several. Each shard emits its
   earliest occurrence of every window, and an aggregation finds the earliest overall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    gather,
    run_ends,
    run_starts,
    flatten_struct_lists,
)
from duesight.llm.difference_cover import build_suffix_array
from duesight.llm.frames import DOCUMENT_KEY, ColumnPassthrough, require, salted_join
from duesight.llm.repeats import (
    MIN_OCCURRENCE_EXPR,
    SPANS_TYPE,
    byte_chunks,
    remove_spans,
    chunk_distinct_texts,
    find_candidate_runs,
    with_spans,
)
from duesight.llm.runtime import (
    map_partitions,
    map_texts,
    make_text_udf,
    rebatch_by_key,
)
from duesight.operators.relational import aggregate, with_columns, union_by_name
from duesight.scratch import Scratch

_NEIGHBOURHOOD_BYTES = 2048
_SORT_BYTES = 48_000
_COMPARE_BATCH_SIZE = 4096

_SOURCE_COLUMNS = ["text_no", *DOCUMENT_KEY]
_SOURCE_SCHEMA = "text_no long, id_order long, text_hash long"
_CORPUS_ORDER = [*DOCUMENT_KEY, "start"]


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, shard_occurrences: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Texts are compared as unmodified UTF-8 bytes. A substring never crosses documents, but may overlap
    its earlier occurrence. Earlier means a smaller ``doc_id``, or a smaller offset in the same
    document. Adds ``kept_bytes``, which may contain a partial character where a removal splits one,
    and ``removed``, the merged removed ranges as half-open byte spans.

    Documents without an id sort last, and different texts with the same id are ordered by their
    ``xxhash64``. Rows with the same id and text are treated as one document and get the same result.
    Nothing is removed from null, empty or short texts.

    ``shard_occurrences`` is the approximate maximum number of occurrences of an anchor per shard. It
    bounds task memory and never changes the result.
    """
    require(min_bytes > 1, "min_bytes must be at least 2")
    require(shard_occurrences > 0, "shard_occurrences must be positive")
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    scratch = Scratch(documents.sparkSession)
    texts = chunk_distinct_texts(passthrough.rows, byte_chunks(min_bytes), scratch)
    runs = find_candidate_runs(
        texts, RaggedArray.of_bytes, min_bytes, scratch, home=MIN_OCCURRENCE_EXPR
    )
    sharded_runs = scratch.save(_assign_shards(runs, shard_occurrences), "runs")
    shard_results = scratch.save(
        _search_shards(texts.join(sharded_runs, "text_no"), min_bytes), "repeats"
    )
    first_occurrences = scratch.save(texts.drop("text"), "first-copies")
    scratch.release(texts, sharded_runs)
    spans = scratch.conclude(
        _resolve_split_anchors(shard_results), "spans", keep=first_occurrences
    )

    remove_repeats_udf = make_text_udf(
        documents.sparkSession,
        partial(_remove_repeats, window=min_bytes),
        f"struct<kept: binary, removed: {SPANS_TYPE}>",
    )
    annotated = with_spans(passthrough.rows, first_occurrences, spans)
    result = annotated.withColumn(
        "cut", remove_repeats_udf("text", "spans", F.isnull("copied"))
    )
    return passthrough.finish(result, kept_bytes="cut.kept", removed="cut.removed")


def _assign_shards(runs: DataFrame, shard_occurrences: int) -> DataFrame:
    """Assign each run a ``shard``, flag whether its anchor is ``split``, and collect ``runs`` per chunk."""
    # Round up to a power of two so that neighbouring anchors of similar weight are split the same way.
    num_salts = f"shiftleft(1L, cast(greatest(ceil(log2(weight / {shard_occurrences})), 0) AS int))"
    salt = f"pmod(xxhash64(text_no, first div {_NEIGHBOURHOOD_BYTES}), {num_salts})"
    sharded = with_columns(
        runs,
        shard=f"xxhash64(home div {_NEIGHBOURHOOD_BYTES}, {salt})",
        split=f"weight > {shard_occurrences}",
    )
    return aggregate(
        sharded, ["text_no"], runs="collect_list(struct(first, last, shard, split))"
    )


def _search_shards(texts: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans per shard, plus unresolved windows of split anchors, marked by a ``digest``."""
    passages = map_texts(
        texts,
        partial(_extract_passages, window=window),
        f"{_SOURCE_SCHEMA}, start int, shard long, split boolean, content binary",
    )
    shard_results = map_partitions(
        passages.repartition("shard").sortWithinPartitions("shard"),
        partial(_search_batches, window=window),
        f"{_SOURCE_SCHEMA}, start int, end int, content binary",
    )
    return with_columns(
        shard_results, digest="unhex(left(sha2(content, 256), 32))"
    ).drop("content")


def _extract_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the bytes of each contiguous range of windows assigned to the same shard."""
    texts = RaggedArray.of_bytes(batch["text"])
    rows, runs = flatten_struct_lists(batch["runs"])
    order = np.lexsort([runs["first"], rows])
    first, last, shard, is_split = (
        runs[name][order] for name in ("first", "last", "shard", "split")
    )
    is_run_start = run_starts(rows, shard, is_split)
    is_run_start[1:] |= first[1:] > last[:-1] + 1
    rows = rows[is_run_start]
    first = first[is_run_start]
    last = last[run_ends(is_run_start)]
    content = gather(texts.values, texts.bounds[rows] + first, last - first + window)
    start = first + batch["symbol_no"].to_numpy()[rows]
    columns = {
        "start": start,
        "shard": shard[is_run_start],
        "split": is_split[is_run_start],
    }
    return _with_source_columns(batch, rows, **columns, content=content.to_binary())


def _search_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard_batch in rebatch_by_key(batches, "shard", _SORT_BYTES):
        passages = shard_batch.sort_by(
            [(column, "ascending") for column in _CORPUS_ORDER]
        )
        text = RaggedArray.of_bytes(passages["content"])
        is_duplicate = np.zeros(len(text.values), dtype=bool)
        is_duplicate[text.window_starts(window)] = True
        suffixes = build_suffix_array(text.values)
        suffixes = suffixes[is_duplicate[suffixes]]
        earliest = np.minimum.reduceat(
            suffixes, _find_prefix_boundaries(text.values, suffixes, window)
        )
        is_duplicate[earliest] = False

        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + window - 1
        yield _to_source_spans(
            passages, text, starts, ends, pa.nulls(len(starts), pa.binary())
        )

        is_split = passages["split"].to_numpy(zero_copy_only=False)
        if is_split.any():
            starts = np.sort(earliest[is_split[text.row_at(earliest)]])
            content = gather(
                text.values, starts, np.full(len(starts), window)
            ).to_binary()
            yield _to_source_spans(passages, text, starts, starts + window, content)


def _find_prefix_boundaries(
    text: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of sorted ``suffixes`` whose first ``window`` bytes differ from the previous one's."""
    windows = sliding_window_view(text, window)
    is_boundary = np.ones(len(suffixes), dtype=bool)
    for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        end = start + _COMPARE_BATCH_SIZE
        prefixes = windows[suffixes[start - 1 : end]]
        is_boundary[start:end] = (prefixes[1:] != prefixes[:-1]).any(axis=1)
    return np.flatnonzero(is_boundary)


def _to_source_spans(
    passages: pa.RecordBatch,
    text: RaggedArray,
    starts: np.ndarray,
    ends: np.ndarray,
    content: pa.Array,
) -> pa.RecordBatch:
    """Convert span offsets in the concatenated ``passages`` to offsets in their source texts."""
    rows = text.row_at(starts)
    shift = passages["start"].to_numpy()[rows] - text.bounds[rows]
    start, end = ((endpoint + shift).astype(np.int32) for endpoint in (starts, ends))
    return _with_source_columns(passages, rows, start=start, end=end, content=content)


def _with_source_columns(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _SOURCE_COLUMNS} | columns
    )


def _resolve_split_anchors(shard_results: DataFrame) -> DataFrame:
    """Return all duplicate spans: those found within a shard and those that occur earlier in another."""
    unresolved = shard_results.filter("digest IS NOT NULL")
    position = f"struct({', '.join(_CORPUS_ORDER)})"
    digest_stats = aggregate(
        unresolved, ["digest"], earliest=f"min({position})", weight="count(*)"
    )
    digest_stats = digest_stats.filter("weight > 1")
    joined = salted_join(
        unresolved, digest_stats, "digest", weights=digest_stats, salt="text_no, start"
    )
    spans = [
        shard_results.filter("digest IS NULL"),
        joined.filter(f"{position} > earliest"),
    ]
    return union_by_name(df.select("text_no", "start", "end") for df in spans)


def _remove_repeats(
    text: pa.Array, spans: pa.Array, later_copy: pa.Array, window: int
) -> pa.Array:
    texts = RaggedArray.of_bytes(text)
    remove_all = later_copy.to_numpy(zero_copy_only=False) & (texts.lengths >= window)
    keep_mask, removed_spans = remove_spans(texts, spans, remove_all)
    remaining = RaggedArray(
        texts.values[keep_mask],
        lengths_to_bounds(texts.lengths - texts.count(~keep_mask)),
    )
    return pa.StructArray.from_arrays(
        [remaining.to_binary(), removed_spans], ["kept", "removed"]
    )
