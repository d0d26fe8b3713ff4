"""Tests for MinHash signatures, and near-duplicate clustering against an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duesight.llm import near_dedup, queries
from duesight.llm.arrays import RaggedArray
from duesight.llm.minhash import MinHasher
from duesight.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from duesight.llm.set_index import SetIndex
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)


def shingles(text: str | None) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_cluster_representatives(texts: list[str | None]) -> list[int]:
    """Return, for each text, the lowest index in its connected component of near duplicates."""
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged_ids = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return component_ids


def assert_matches_all_pairs(
    spark, rows: list, hasher: MinHasher = MinHasher()
) -> list:
    result_df = group_near_duplicates(documents(spark, rows), hasher=hasher)
    actual = result_df.selectExpr("*", "xxhash64(coalesce(text, '')) AS tie").collect()
    actual.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.tie))
    distinct_rows = list(dict.fromkeys((row.doc_id, row.text) for row in actual))
    representatives = dict(
        zip(
            distinct_rows,
            (
                distinct_rows[n]
                for n in find_cluster_representatives(
                    [text for _, text in distinct_rows]
                )
            ),
        )
    )
    assert_same_rows(
        [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in actual],
        [
            (
                row[0],
                len(shingles(row[1])),
                representatives[row][0],
                representatives[row] == row,
            )
            for row in rows
        ],
    )
    return actual


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("size", [12, 600])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hasher, match_rates = MinHasher(), []
    for trial in range(150):
        texts = [
            make_numbered_words(offset, offset + size + 4, f"t{trial}w")
            for offset in (0, size // 4)
        ]
        left, right = map(hasher.signature, hasher.shingle_sets(pa.array(texts)))
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)


def test_matches_all_pairs_on_duplicates_chains_thresholds_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("duesight.llm.frames.SLICE_ROWS", 4)
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    texts = [
        *[original] * 10,
        original.replace("k", "K").replace(" ", "\n "),
        *(
            replace_random_words(original, seed, edits=seed % 9 + 1)
            for seed in range(40)
        ),
        *(make_numbered_words(offset, offset + 104) for offset in range(0, 120, 12)),
        *(
            f"{boilerplate} {generate_text(50 + suffix_length, suffix_length)}"
            for suffix_length in range(5, 45)
        ),
        *(make_numbered_words(0, end, "exact") for end in (79, 104)),
        *(make_numbered_words(0, end, "short") for end in (78, 104)),
        *("two words", "Two  words", "two words more", "É", "é"),
    ]
    actual = assert_matches_all_pairs(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    )
    assert sum(row.kept for row in actual if (row.text or "").startswith("exact")) == 1
    assert sum(row.kept for row in actual if (row.text or "").startswith("short")) == 2


def test_finds_edges_missed_by_initial_star_comparison(spark):
    # With one bucket per text, many unrelated near-duplicate pairs share a single bucket centre.
    hasher = MinHasher(bands=1, rows=1)
    shared_prefix = make_numbered_words(0, 100)
    duplicate_pairs = [
        [
            f"{shared_prefix} {make_numbered_words(0, length, f'pair{pair}w')}"
            for length in (40, 41)
        ]
        for pair in range(12)
    ]
    hot_bucket = hasher.buckets(hasher.shingle_sets(pa.array([shared_prefix]))).values[
        0
    ]
    duplicate_pairs = [
        pair
        for pair in duplicate_pairs
        if all(hasher.buckets(hasher.shingle_sets(pa.array(pair))).values == hot_bucket)
    ]
    actual = assert_matches_all_pairs(
        spark, list(enumerate(sum(duplicate_pairs, []))), hasher
    )
    assert sum(row.kept for row in actual) == len(duplicate_pairs) > 2


@pytest.mark.parametrize("block_shingles", [1_000_000, 5000])
def test_clusters_variants_near_similarity_threshold(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr("duesight.llm.near_dedup.BLOCK_SHINGLES", block_shingles)
    original = generate_text(3, 50)
    rows = [
        (seed, replace_random_words(original, seed, edits=seed % 3 + 1))
        for seed in range(200)
    ]
    actual = assert_matches_all_pairs(spark, rows)
    assert 10 < sum(row.kept for row in actual) < 150


def test_skips_comparing_templated_texts_just_below_threshold(spark, monkeypatch):
    texts = [
        f"{make_numbered_words(0, 104)} {make_numbered_words(0, 17, f'own{n}w')}"
        for n in range(300)
    ]
    shingle_sets = MinHasher().shingle_sets(pa.array(texts * 2))
    shingle_lists = RaggedArray(
        shingle_sets.values.view(np.int64), shingle_sets.bounds
    ).to_lists()
    indices = np.arange(600)
    candidates = pa.table(
        {"shingles": shingle_lists, "component": indices % 300, "leads": indices < 299}
    )
    assert (
        not near_dedup._linkable_mask(candidates, 75).any()
        and near_dedup._linkable_mask(candidates, 74).all()
    )

    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 5000)
    actual = assert_matches_all_pairs(
        spark, list(enumerate([*texts, f"{texts[7]} and more"]))
    )
    assert sum(row.kept for row in actual) == 300


@given(st.lists(st.sets(st.integers(0, 9)), min_size=2, max_size=8))
def test_set_index_computes_intersection_sizes(sets):
    query_set, *indexed_sets = (
        np.array(sorted(values), dtype=np.int64) for values in sets
    )
    actual = SetIndex(RaggedArray.of_arrays(indexed_sets)).intersection_sizes(query_set)
    assert actual.tolist() == [len(sets[0] & other) for other in sets[1:]]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(actual, [rows[1], (7, None), (8, "")])


def test_near_duplicates_query(spark):
    doc_ids, texts = zip(
        *sorted(load_dataset_rows("documents", "doc_id", "text", scale="sf0.001"))
    )
    expected = [
        (
            doc_id,
            len(shingles(text)),
            doc_ids[representative_index],
            doc_ids[representative_index] == doc_id,
        )
        for doc_id, text, representative_index in zip(
            doc_ids, texts, find_cluster_representatives(texts)
        )
    ]
    assert_same_rows(
        queries.near_duplicates(spark, get_data_dir("sf0.001")).collect(), expected
    )
