"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains
``t`` of a window's ``n`` shingles must contain at least one of any ``n - t + 1`` of them (Chaudhuri,
Ganti and Kaushik, "A primitive operator for similarity joins", 2006). The steps are:

1. Count the benchmark's shingles across all documents, and select each window's least frequent
   shingles as its *prefix*.
2. Join document shingles against the prefixes only.
3. Derive the window's start position from each candidate match. Drop the candidate if the document is
   shorter than the window, or the window would extend past either end.
4. Verify each candidate by comparing the document's words in that window with the item's.

Windows shared by many items, such as a common instruction, are deduplicated and searched once. Their
items are joined back to the documents afterwards.

Size-capped bitmaps filter out most document shingles before both joins. They allow false positives
but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from duesight.llm.arrays import (
    RaggedArray,
    HashedWords,
    lengths_to_bounds,
    byte_class,
    gather,
    hash_ngrams,
    concat_ranges,
    find_word_spans,
)
from duesight.llm.frames import (
    DOCUMENT_KEY,
    ColumnPassthrough,
    count_by_key,
    require,
    salted_join,
)
from duesight.llm.runtime import map_texts, make_text_udf
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.scratch import Scratch

WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
SHINGLE_WORDS = 3

_KEY_COLUMNS = list(DOCUMENT_KEY)
_BITS_PER_SHINGLE = 256
_BITMAP_BITS = (1 << 23, 1 << 27)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Flag the words in ``documents`` that fall within a match of a ``benchmark`` item's window.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. It matches where at least ``min_percent`` percent of its shingles
    appear at the same offsets. The default requires an exact match.

    Adds ``n_words``, ``hit_words`` (ascending word indices), ``item_ids`` (ascending) and
    ``contaminated``. Null and empty texts in either input have no words and never match. An item with
    a null id still flags words but is omitted from ``item_ids``, which is deduplicated. Each document
    row is evaluated on its own text, regardless of its id.
    """
    require(window_words > 0, "window_words must be positive")
    require(0 < min_percent <= 100, "min_percent must be from 1 to 100")
    spark = documents.sparkSession
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    scratch = Scratch(spark)
    keyed_df = with_columns(passthrough.rows, **DOCUMENT_KEY)
    texts = keyed_df.select(*_KEY_COLUMNS, "text")

    item_windows = scratch.save(
        _build_item_windows(benchmark, window_words), "item-windows"
    )
    phrases = scratch.save(_deduplicate_phrases(item_windows), "phrases")
    windows = phrases.selectExpr(
        "* EXCEPT (shingles, weight)", "posexplode(shingles) AS (offset, shingle)"
    )
    shingle_counts = scratch.save(_count_shingles(texts, windows), "rarity")
    prefixes = scratch.save(
        _select_prefix_shingles(windows, shingle_counts, min_percent), "prefixes"
    )
    matches = salted_join(
        _build_probes(texts, prefixes, window_words),
        prefixes,
        "shingle",
        weights=shingle_counts,
        salt=f"{', '.join(_KEY_COLUMNS)}, position",
    )
    occurrences = scratch.save(
        _verified(matches).select(*_KEY_COLUMNS, "owners", "start", "length"),
        "occurrences",
    )
    hits = scratch.conclude(
        _aggregate_hits(occurrences, _map_owners_to_items(item_windows, phrases)),
        "contamination",
    )

    word_count_udf = make_text_udf(spark, _count_words, "long")
    annotated_df = keyed_df.withColumn("n_words", word_count_udf("text")).join(
        hits, _KEY_COLUMNS, "left"
    )
    return passthrough.finish(
        annotated_df,
        n_words="n_words",
        hit_words="coalesce(hit_words, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated="hit_words IS NOT NULL",
    )


def _tokenize_words(column: pa.Array) -> HashedWords:
    return HashedWords.of(column, WORD_BYTES, lower=True)


def _count_words(column: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(column)
    starts, _ = find_word_spans(texts, WORD_BYTES)
    return pa.array(np.diff(np.searchsorted(starts, texts.bounds)))


def _build_phrases(
    words: HashedWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return words.joined(
        RaggedArray(concat_ranges(starts, lengths), lengths_to_bounds(lengths))
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as a ``phrase`` and its ``shingles`` of ``width`` words."""

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        lengths = np.minimum(words.lengths, window_words)
        batches = []
        for width in range(1, SHINGLE_WORDS + 1):
            item_indices = np.flatnonzero(np.minimum(lengths, SHINGLE_WORDS) == width)
            counts = (words.lengths - lengths + 1)[item_indices]
            rows = np.repeat(item_indices, counts)
            starts = concat_ranges(words.bounds[item_indices], counts)
            ngrams = hash_ngrams(words.values, width).view(np.int64)
            columns = {
                "item_id": batch["item_id"].take(rows),
                "phrase": _build_phrases(words, starts, lengths[rows]),
                "length": lengths[rows].astype(np.int32),
                "width": np.full(len(rows), width, dtype=np.int32),
                "shingles": gather(
                    ngrams, starts, lengths[rows] - width + 1
                ).to_lists(),
            }
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    items = ColumnPassthrough(benchmark, "item_id", "text").rows.select(
        "item_id", "text"
    )
    schema = f"item_id {items.dtypes[0][1]}, phrase string, length int, width int, shingles array<long>"
    return map_texts(items, extract_windows, schema).distinct()


def _deduplicate_phrases(item_windows: DataFrame) -> DataFrame:
    """Return one row per phrase, with its item count (``weight``) and item set hash (``owners``)."""
    keys = ["phrase", "length", "width", "shingles"]
    return aggregate(
        item_windows, keys, weight="count(*)", owners="bit_xor(xxhash64(item_id))"
    )


def _map_owners_to_items(item_windows: DataFrame, phrases: DataFrame) -> DataFrame:
    """Map each ``owners`` hash to every ``item_id`` in its set."""
    phrase_owners = phrases.select("phrase", "owners")
    joined_df = salted_join(
        item_windows, phrase_owners, "phrase", weights=phrases, salt="item_id"
    )
    return joined_df.select("owners", "item_id").distinct()


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap prefilter for shingles, with few false positives and no false negatives."""

    bitmap: Broadcast[np.ndarray]
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleFilter:
        count, widths = shingles.selectExpr("count(*)", "collect_set(width)").first()
        bit_count = int(
            np.clip(1 << (count * _BITS_PER_SHINGLE).bit_length(), *_BITMAP_BITS)
        )
        nonzero_slots = aggregate(
            shingles,
            [f"shiftright(shingle & {bit_count - 1}, 6) AS slot"],
            bits="bit_or(shiftleft(1L, cast(shingle & 63 AS int)))",
        ).toArrow()
        bitmap = np.zeros(bit_count // 64, dtype=np.int64)
        bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
        return cls(
            shingles.sparkSession.sparkContext.broadcast(bitmap),
            widths or [SHINGLE_WORDS],
        )

    def passing(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the shingles in ``words`` that pass the filter."""
        positions, shingles = zip(*self._passing_by_width(words))
        return np.concatenate(positions), np.concatenate(shingles)

    def _passing_by_width(
        self, words: HashedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bitmap = self.bitmap.value
        for width in self.widths:
            ngrams = hash_ngrams(words.values, width).view(np.int64)
            positions = np.flatnonzero(
                bitmap[ngrams >> 6 & len(bitmap) - 1] >> (ngrams & 63) & 1
            )
            positions = positions[
                positions + width <= words.bounds[words.row_at(positions) + 1]
            ]
            yield positions, ngrams[positions]


def _count_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Count occurrences of each benchmark shingle across ``texts`` and ``windows``, as ``weight``."""
    shingle_filter = _ShingleFilter.of(windows)
    occurrences = map_texts(
        texts.select("text"),
        lambda batch: pa.record_batch(
            {"shingle": shingle_filter.passing(_tokenize_words(batch["text"]))[1]}
        ),
        "shingle long",
    )
    return count_by_key(
        union_by_name([occurrences, windows.select("shingle")]), "shingle"
    )


def _select_prefix_shingles(
    windows: DataFrame, shingle_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Select each window's rarest shingles, so that any match of ``needed`` shingles includes one."""
    joined_df = salted_join(
        windows, shingle_counts, "shingle", weights=shingle_counts, salt="phrase"
    )
    ranked_df = with_columns(
        joined_df,
        rank="row_number() OVER (PARTITION BY phrase ORDER BY weight, offset)",
        needed=f"((length - width + 1) * {min_percent} + 99) div 100",
    )
    return ranked_df.filter("rank <= (length - width + 1) - needed + 1").drop(
        "rank", "weight"
    )


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return document shingles that may be in a prefix, with their surrounding words as ``context``."""
    return map_texts(
        texts,
        partial(_probe, screen=_ShingleFilter.of(prefixes), reach=window_words),
        "id_order long, text_hash long, n_words int, position int, context_start int, "
        "shingle long, context string",
    )


def _probe(batch: pa.RecordBatch, screen: _ShingleFilter, reach: int) -> pa.RecordBatch:
    words = _tokenize_words(batch["text"])
    positions, shingles = screen.passing(words)
    rows = words.row_at(positions)
    starts = np.maximum(positions - reach + 1, words.bounds[rows])
    ends = np.minimum(positions + reach, words.bounds[rows + 1])
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _KEY_COLUMNS}
        | {
            "n_words": words.lengths[rows].astype(np.int32),
            "position": (positions - words.bounds[rows]).astype(np.int32),
            "context_start": (starts - words.bounds[rows]).astype(np.int32),
            "shingle": shingles,
            "context": _build_phrases(words, starts, ends - starts),
        }
    )


def _verified(matches: DataFrame) -> DataFrame:
    """Keep the candidate ``matches`` that meet the threshold, adding their ``start`` word index."""
    aligned_df = with_columns(matches, start="position - offset")
    in_bounds_df = aligned_df.filter(
        "n_words >= length AND start BETWEEN 0 AND n_words - length"
    )
    candidate_words = "slice(split(context, ' '), start - context_start + 1, length)"
    word_matches = f"zip_with({candidate_words}, split(phrase, ' '), (ours, theirs) -> ours = theirs)"
    # A shingle matches wherever the run of consecutive matching words is at least its width.
    matched_shingle_count = f"""aggregate(
        {word_matches},
        struct(0 AS streak, 0 AS total),
        (seen, agrees) -> struct(
            if(agrees, seen.streak + 1, 0) AS streak,
            seen.total + if(agrees AND seen.streak + 1 >= width, 1, 0) AS total
        )
    ).total"""
    return in_bounds_df.filter(f"{matched_shingle_count} >= needed")


def _aggregate_hits(occurrences: DataFrame, owner_items: DataFrame) -> DataFrame:
    words = project(
        occurrences, *_KEY_COLUMNS, word="explode(sequence(start, start + length - 1))"
    )
    hits = occurrences.select(*_KEY_COLUMNS, "owners").distinct()
    items = salted_join(
        hits,
        owner_items,
        "owners",
        weights=count_by_key(hits, "owners"),
        salt=", ".join(_KEY_COLUMNS),
    )
    return aggregate(
        union_by_name([words, items]),
        _KEY_COLUMNS,
        hit_words="sort_array(collect_set(word))",
        item_ids="sort_array(collect_set(item_id))",
    )
