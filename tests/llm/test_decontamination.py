"""Tests for benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from duesight.llm import decontamination, queries
from duesight.llm.decontamination import find_contamination
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows: list, items: list) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(item_ids)),
                bool(hit_positions),
            )
        )
    return results


def collect_contamination(spark, rows: list, items: list, **options) -> list[tuple]:
    benchmark_df = documents(spark, items).toDF("item_id", "text")
    return [
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in find_contamination(
            documents(spark, rows), benchmark_df, **options
        ).collect()
    ]


def test_matches_brute_force_on_passages_short_items_and_edge_cases(spark):
    question = generate_text(1, 25).split()
    items = [
        *[(10, " ".join(question))] * 2,
        (9, " ".join(question[5:17])),
        (2, "One"),
        (3, "red, GREEN"),
        (3, "a b c d"),
        (None, generate_text(902, 12)),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        " ".join(question[:10]),
        " ".join(question[:9]),
        " ".join(question[16:]),
        " ".join(reversed(question)),
        f"{generate_text(2, 30)} {'-- '.join(question).replace('k', 'K')}. {generate_text(3, 5)}",
        "it ends in red",
        "green starts it, then red_green; someone",
        "a b c a b c d a b",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        collect_contamination(spark, rows, items),
        brute_force_contamination(rows, items),
    )


def test_matches_brute_force_when_every_shingle_is_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr("duesight.llm.frames.SLICE_ROWS", 4)
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(80)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randrange(7, 16)))) for n in range(8)]
    assert_same_rows(
        collect_contamination(spark, rows, items),
        brute_force_contamination(rows, items),
    )


def test_prefix_shared_by_all_items_is_verified_once(spark, monkeypatch):
    original_verify = decontamination._verified
    candidate_counts = []

    def count_and_verify(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    prefix = " ".join(f"lead{n}" for n in range(30))
    rows, items = (
        [(n, f"{prefix} {kind}{n}") for n in range(40)] for kind in ("doc", "item")
    )
    assert_same_rows(
        collect_contamination(spark, rows, items),
        brute_force_contamination(rows, items),
    )
    assert candidate_counts == [40 * 21]


def test_lower_threshold_tolerates_one_changed_word(spark):
    rows = [(1, "a b c d X f g h i j"), (2, "a b X d e f g X i j")]
    actual = collect_contamination(
        spark, rows, [(7, "a b c d e f g h i j")], min_percent=60
    )
    assert_same_rows(
        actual, [(1, 10, tuple(range(10)), (7,), True), (2, 10, (), (), False)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_contamination(spark, [(1, "some words")], []) == [
        (1, 2, (), (), False)
    ]


def test_benchmark_overlap_query(spark):
    rows = load_dataset_rows("documents", "doc_id", "text")
    items = load_dataset_rows("benchmark", "item_id", "text")
    expected = []
    for (
        doc_id,
        num_words,
        hit_positions,
        item_ids,
        contaminated,
    ) in brute_force_contamination(rows, items):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, len(hit_positions), len(item_ids), digest, contaminated)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, get_data_dir("sf0.01")).collect(), expected
    )
