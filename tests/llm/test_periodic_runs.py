"""Tests for periodic run detection against brute force, and for the underlying Re-Pair grammar."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight import InvalidRequestError
from duesight.llm.arrays import RaggedArray, lengths_to_bounds
from duesight.llm.periodic_runs import RunFinder, find_periodic_runs
from duesight.llm.queries import summarize_runs
from duesight.llm.re_pair import re_pair
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    find_true_spans,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)

# Generates short sequences that are recursively concatenated and repeated.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.builds(
        lambda sequences, repeats: (sum(sequences, []) * repeats)[:300],
        st.lists(children, max_size=3),
        st.integers(1, 6),
    ),
)


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period at every position, keeping each run's smallest period."""
    ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = ids[period:] == ids[:-period]
        min_matches = max(min_words, min_repeats * period) - period
        for start, end in (
            find_true_spans(match_mask.tobytes())
            if match_mask.sum() >= min_matches
            else []
        ):
            if end - start >= min_matches:
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def to_ragged_array(texts: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.array(sum(texts, []), dtype=np.int64),
        lengths_to_bounds([len(text) for text in texts]),
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, max_size=3), st.integers(1, 9), st.integers(4, 6)
)
def test_runs_match_brute_force(texts, min_words, min_repeats):
    ids = to_ragged_array(texts)
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(ids.bounds, texts)
        for start, length, period in brute_force_runs(text, min_words, min_repeats)
    ]
    assert RunFinder(min_words, min_repeats).runs(ids).T.tolist() == expected


def test_hash_collision_does_not_produce_false_run():
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    thue_morse_word = [i.bit_count() % 2 for i in range(1 << 14)]
    assert RunFinder(6, 4).runs(to_ragged_array([thue_morse_word])).size == 0


@settings(deadline=None)
@given(st.lists(NESTED_REPEATS_STRATEGY, max_size=3))
def test_grammar_derives_input_texts(texts):
    ids = to_ragged_array(texts)
    boundary_counts = Counter()
    for rules in re_pair(ids):
        for positions, left_length, length in zip(
            rules.positions, rules.left_lengths, rules.lengths
        ):
            assert (
                len({ids.values[pos : pos + length].tobytes() for pos in positions})
                == 1
            )
            boundary_counts.update((positions + left_length).tolist())
    assert boundary_counts == Counter(
        set(range(len(ids.values))) - set(ids.bounds.tolist())
    )


def test_re_pair_merges_most_frequent_pair_first_and_compresses_periodic_input():
    first_rules, *_ = re_pair(to_ragged_array([[1, 2, 3, 2, 3, 1, 2, 3]]))
    assert [sorted(positions) for positions in first_rules.positions] == [[1, 3, 6]]
    assert (
        sum(
            len(rules.lengths)
            for rules in re_pair(to_ragged_array([list(range(10)) * 10_000]))
        )
        < 60
    )


def test_find_periodic_runs_on_edge_cases_and_sample_data(spark):
    repeated_line = f"la la la la la la la {generate_text(1, 5)}\n"
    rows = [
        (1, "a a a a a"),
        (2, "x a\ta\na  a a a A"),
        (3, f"intro {repeated_line * 5} la la"),
        (4, "a b a b a b a b b b b b b"),
        (5, f"{generate_text(2, 700)} " * 6),
        *make_edge_case_rows(),
        *load_dataset_rows("documents", "doc_id", "text"),
    ]
    expected = []
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        runs = brute_force_runs(words)
        expected.append((doc_id, len(words), tuple(runs), collapse_runs(words, runs)))
    actual = find_periodic_runs(documents(spark, rows)).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed_text)
            for row in actual
        ],
        expected,
    )


def test_very_long_repetition_is_single_run(spark):
    (row,) = (
        find_periodic_runs(documents(spark, [(1, "go " + "0 " * 1_000_000)]))
        .drop("text")
        .collect()
    )
    assert (row.runs, row.collapsed_text) == ([(1, 1_000_000, 1)], "go 0")


def test_summary_reports_first_run_with_most_repeats(spark):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    rows = [(1, "x " * 6 + "a b " * 6 + "a " + "c d " * 6 + "c"), (2, None)]
    expected = [
        (
            1,
            3,
            6,
            13,
            2,
            6500,
            sha256_hex("0,6,1\n6,13,2\n19,13,2\n"),
            sha256_hex("x a b c d"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
    assert_same_rows(summarize_runs(documents(spark, rows)).collect(), expected)


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(InvalidRequestError):
        find_periodic_runs(documents(spark, []), min_repeats=3)
