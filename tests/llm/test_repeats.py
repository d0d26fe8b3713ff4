"""Tests for byte- and word-level substring deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duesight.llm import queries
from duesight.llm.arrays import RaggedArray, lengths_to_bounds
from duesight.llm.difference_cover import build_suffix_array
from duesight.llm.repeats import CHUNK_WINDOWS
from duesight.llm.suffix_array_dedup import remove_repeated_bytes
from duesight.llm.suffix_tree_dedup import SubTree, remove_repeated_words
from duesight.scratch import Scratch
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    find_true_spans,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)


def brute_force_deduplicate_bytes(
    texts: list[str | None], window: int
) -> list[tuple[bytes, tuple]]:
    """Return the retained bytes and removed spans for each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((kept_bytes, tuple(find_true_spans(removal_mask))))
    return results


def brute_force_deduplicate_words(
    texts: list[str | None], window: int
) -> list[tuple[int, str, tuple]]:
    """Return the word count, retained text and removed spans for each text."""
    tokenized_texts = [WORD_PATTERN.findall(text or "") for text in texts]
    ngrams_per_text = [
        [" ".join(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    results = []
    for words, ngrams in zip(tokenized_texts, ngrams_per_text):
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = [True] * window
        kept_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results.append((len(words), kept_text, tuple(find_true_spans(removal_mask))))
    return results


def repetitive_rows() -> list:
    original = generate_text(1, 400)
    boilerplate = generate_text(2, 45)
    texts = [
        *[original] * 3,
        *(
            replace_random_words(original, seed, edits=seed % 6 + 1)
            for seed in range(12)
        ),
        *(
            f"{generate_text(100 + n, n)} {boilerplate}\n{generate_text(200 + n, 30 - n)}"
            for n in range(30)
        ),
        "spam " * 200,
        f"{generate_text(3, 36)} {generate_text(4, 5)} {generate_text(3, 36)}",
        *(f"{delimiter}{'é' * 49}a{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{'ü' * 50}{delimiter}" for delimiter in "34"),
        *(f"{delimiter} {generate_text(5, 34)} {delimiter}" for delimiter in "56"),
        *(f"{delimiter} {generate_text(6, 35)} {delimiter}" for delimiter in "78"),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def few_symbol_rows() -> list:
    rng = random.Random(1)
    return [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(60)]


@given(
    st.lists(st.integers(0, 3), max_size=60)
    | st.lists(st.integers(0, 2**30), max_size=20)
)
def test_suffix_array_sorts_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, dtype=np.int64)).tolist() == expected


def test_subtree_has_node_at_each_branch_from_min_depth():
    paths = [[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 6], [1, 7], [1, 2, 3, 4]]
    ragged_paths = RaggedArray(
        np.concatenate(paths), lengths_to_bounds([len(path) for path in paths])
    )
    tree = SubTree.build(ragged_paths, min_depth=2)
    leaves_by_depth = {
        depth: sorted(tree.leaves[first : last + 1])
        for depth, first, last in zip(tree.depths, tree.firsts, tree.lasts)
    }
    assert leaves_by_depth == {2: [0, 1, 2, 4], 3: [0, 1, 4], 4: [0, 4]}
    # Paths 0 and 4 are preceded by the same word, so their shared repeat is not left-maximal.
    assert tree.longest_maximal_repeats(np.array([8, 9, 8, 8, 8])).tolist() == [
        3,
        3,
        2,
        0,
        3,
    ]


@pytest.mark.parametrize(
    ("rows", "window", "limit"),
    [(repetitive_rows, 100, 512), (repetitive_rows, 100, 2), (few_symbol_rows, 11, 4)],
)
def test_repeated_bytes_match_brute_force(spark, rows, window, limit):
    result_df = remove_repeated_bytes(documents(spark, rows()), window, limit)
    actual = result_df.selectExpr("*", "xxhash64(coalesce(text, '')) AS tie").collect()
    actual.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.tie))
    distinct_rows = list(dict.fromkeys((row.doc_id, row.text) for row in actual))
    expected = dict(
        zip(
            distinct_rows,
            brute_force_deduplicate_bytes([text for _, text in distinct_rows], window),
        )
    )
    assert_same_rows(
        [
            (row.doc_id, row.kept_bytes, tuple(map(tuple, row.removed)))
            for row in actual
        ],
        [(row[0], *expected[row]) for row in rows()],
    )


@pytest.mark.parametrize(
    ("rows", "window", "limit"),
    [(repetitive_rows, 35, 20_000), (repetitive_rows, 35, 3), (few_symbol_rows, 6, 4)],
)
def test_repeated_words_match_brute_force(spark, rows, window, limit):
    actual = remove_repeated_words(documents(spark, rows()), window, limit).collect()
    distinct_rows = list(dict.fromkeys(rows()))
    expected = dict(
        zip(
            distinct_rows,
            brute_force_deduplicate_words([text for _, text in distinct_rows], window),
        )
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.kept_text, tuple(map(tuple, row.removed)))
            for row in actual
        ],
        [(row[0], *expected[row]) for row in rows()],
    )


def test_chunks_shorter_than_window_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("duesight.llm.repeats.CHUNK_WINDOWS", 5)
    test_repeated_bytes_match_brute_force(spark, few_symbol_rows, 11, 512)
    test_repeated_words_match_brute_force(spark, few_symbol_rows, 6, 20_000)


@pytest.mark.parametrize(
    ("remove", "unit", "kept"),
    [(remove_repeated_bytes, "-", 1), (remove_repeated_words, "0 ", 0)],
)
def test_runs_per_row_are_bounded_for_periodic_text(
    spark, monkeypatch, remove, unit, kept
):
    original_save, max_run_counts = Scratch.save, []

    def save_spy(scratch, df, name):
        saved_df = original_save(scratch, df, name)
        if "runs" in saved_df.columns:
            max_run_counts.extend(saved_df.selectExpr("max(size(runs))").first())
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_spy)
    assert remove(documents(spark, [(1, unit * 100_000)])).first().removed == [
        (kept, 100_000)
    ]
    assert max(max_run_counts) == CHUNK_WINDOWS


def test_repeated_bytes_query(spark):
    doc_ids, texts = zip(
        *sorted(load_dataset_rows("documents", "doc_id", "text", scale="sf0.001"))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(runs),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, runs) in zip(
            doc_ids, texts, brute_force_deduplicate_bytes(texts, 100)
        )
    ]
    assert_same_rows(
        queries.repeated_bytes(spark, get_data_dir("sf0.001")).collect(), expected
    )


def test_repeated_words_query(spark):
    doc_ids, texts = zip(*load_dataset_rows("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            word_count,
            sum(end - start for start, end in runs),
            sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, (word_count, kept_text, runs) in zip(
            doc_ids, brute_force_deduplicate_words(texts, 35)
        )
    ]
    assert_same_rows(
        queries.repeated_words(spark, get_data_dir("sf0.01")).collect(), expected
    )
