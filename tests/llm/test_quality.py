"""Tests for text statistics against a Python reference and the label model against ground truth."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight.llm import queries
from duesight.llm.quality import (
    STANDARD_RULES,
    LabelModel,
    QualityRule,
    fit_label_model,
    judge_quality,
)
from duesight.llm.text_statistics import measure_texts
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    WORD_PATTERN,
    generate_article,
    documents,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab \n\r\x1c#|é\U0001f600", max_size=60), min_size=1)
)
def test_base_metrics_match_python_reference(texts):
    actual = measure_texts(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in actual] == list(
        map(base_counts, texts)
    )


def test_additional_metrics_for_short_text():
    [metrics] = measure_texts(
        pa.array(["The cat and the DOG!\n12 | é\n\n12 | é"])
    ).to_pylist()
    assert {
        name: count
        for name, count in metrics.items()
        if name not in BASE_METRIC_COLUMNS
    } == {
        "n_letters": 17,
        "n_capitals": 4,
        "n_exclamations": 1,
        "n_lettered_words": 7,
        "n_stop_words": 2,
        "n_distinct_words": 8,
        "n_lines": 3,
        "n_sentence_lines": 1,
    }


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.6, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.6, abs=0.02)


def test_rejects_low_quality_documents_despite_noisy_rule(spark):
    high_quality_rows = [(i, generate_article(10 * i)) for i in range(60)]
    # Synthetic low-quality documents: all caps, excessive symbols and a navigation menu.
    low_quality_rows = [
        (100, generate_article(1000).upper().replace(" ", "!! ")),
        (101, generate_article(1010).replace(" ", "### ")),
        (102, generate_text(1020, 50).replace(" ", " | ")),
    ]
    rules = [
        *STANDARD_RULES,
        QualityRule("coin", bad="word_chars % 2 = 0", good="true"),
    ]
    corpus_df = documents(
        spark, [*high_quality_rows, *low_quality_rows, *make_edge_case_rows()]
    )
    model = fit_label_model(corpus_df, rules)
    actual = judge_quality(corpus_df, rules, model=model).collect()

    assert model.accuracies[-1] == min(model.accuracies)
    kept_ids = {row.doc_id for row in actual if row.kept}
    assert kept_ids >= set(range(60)) and not kept_ids & {
        100,
        101,
        102,
        9000,
        9001,
        9002,
        9003,
        9007,
    }
    assert_same_rows(
        [(row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in actual],
        [
            (doc_id, *base_counts(text))
            for doc_id, text in [
                *high_quality_rows,
                *low_quality_rows,
                *make_edge_case_rows(),
            ]
        ],
    )


def test_document_quality_query_agrees_with_held_out_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, get_data_dir("sf0.01")).collect()
    }
    for doc_id, text in load_dataset_rows("documents", "doc_id", "text"):
        row = results_by_id[doc_id]
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == base_counts(text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = load_dataset_rows("labels", "doc_id", "quality")
    matches = [
        results_by_id[doc_id].kept == label
        for doc_id, label in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert np.mean(matches) > 0.98
