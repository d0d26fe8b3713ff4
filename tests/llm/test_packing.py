"""Tests for tokenization, bin packing and packing documents into sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight.llm import queries
from duesight.llm.bin_packing import DualFeasibleFunction, best_fit_decreasing
from duesight.llm.packing import assemble_sequences, pack_documents, place_pieces
from duesight.llm.tokenization import DEFAULT_VOCABULARY, Encoder, vocabulary_path
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    compute_checksum,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)

TEXT_FRAGMENTS = [
    *"aZ7.,'!é \n\t\r\x0b\x1c\x85\u00a0\u2003\U0001f600",
    " ",
    "\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


def compute_lower_bound(sizes: list[int], capacity: int) -> int:
    values, counts = np.unique(sizes, return_counts=True)
    return DualFeasibleFunction.strongest(values, counts, capacity).bound(
        values, counts
    )


def brute_force_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    size, *rest = sizes
    candidates = {(*loads, size)} | {
        (*loads[:n], load + size, *loads[n + 1 :])
        for n, load in enumerate(loads)
        if load + size <= capacity
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate) for candidate in candidates
    )


def expected_pieces(rows: list, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = encode_with_reference_tokenizer(text, 2)
        boundaries = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    compute_checksum(token_ids[start:end]),
                )
            )
    return pieces


def count_valid_sequences(placements: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def extract_piece_metadata(placements: list) -> list[tuple]:
    return [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in placements
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_encoding_matches_reference_tokenizer(name, texts):
    actual = encoder(name).encode(pa.array(texts, pa.string()), end_id=2)
    assert [row.tolist() for row in actual] == [
        encode_with_reference_tokenizer(text, 2, name) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("duesight.llm.tokenization.MEMO_BYTES", 2000)
    for seed in range(5):
        text = generate_text(seed, 300)
        assert encoder(DEFAULT_VOCABULARY).encode(
            pa.array([text]), 2
        ).values.tolist() == encode_with_reference_tokenizer(text, 2)


def test_best_fit_selects_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes):
    assert (
        sum(sizes) / 12
        <= compute_lower_bound(sizes, 12)
        <= brute_force_min_bins(sizes, 12)
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert compute_lower_bound([51] * 10, 100) == 10
    assert compute_lower_bound([34] * 10, 100) == 5


def test_exchange_rounds_reduce_sequence_count_and_optimality_flags_match_bounds(spark):
    rng = random.Random(3)
    sizes = [(piece_no, rng.randint(1, 100)) for piece_no in range(1200)]
    pieces_df = spark.createDataFrame(sizes, "piece_no long, length long")
    baseline, optimized = (
        place_pieces(pieces_df, 100, 80, rounds).collect() for rounds in (0, None)
    )
    assert_same_rows([(row.piece_no, row.length) for row in optimized], sizes)
    assert count_valid_sequences(optimized, 100) < count_valid_sequences(baseline, 100)

    sequences_by_partition = defaultdict(set)
    for row in optimized:
        sequences_by_partition[row.partition_no, row.sequence_bound, row.certified].add(
            row.sequence_id
        )
    for (_, bound, certified), sequence_ids in sequences_by_partition.items():
        assert len(sequence_ids) >= bound and certified == (len(sequence_ids) == bound)


def test_assembled_sequences_preserve_all_tokens(spark):
    rows = [
        *((n, generate_text(n, 3 * n)) for n in range(40)),
        (40, " a" * 63),
        (41, " a" * 64),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary_path(), 2, 64, partition_pieces=900
    )
    placements = packed_df.collect()
    assert_same_rows(extract_piece_metadata(placements), expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(placements, 64)
    for row in placements:
        sequence = sequences[row.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ]
        assert compute_checksum(token_ids.tolist()) == row.ids_crc32
        assert row.offset in sequence.offsets


def test_packed_pieces_query(spark):
    placements = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    rows = load_dataset_rows("documents", "doc_id", "text")
    assert_same_rows(extract_piece_metadata(placements), expected_pieces(rows, 1024))
    bound = compute_lower_bound([row.length for row in placements], 1024)
    assert count_valid_sequences(placements, 1024) <= 1.005 * bound
