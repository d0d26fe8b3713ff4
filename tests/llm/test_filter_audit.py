"""Tests for the transducer against string functions, and the audit against sequential filtering."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from itertools import permutations
from math import inf

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight import InvalidRequestError
from duesight.llm import queries
from duesight.llm.arrays import HashedWords
from duesight.llm.filter_audit import SYMBOLS, audit_filter_orders, judge_by_filters
from duesight.llm.transducer import count_texts
from duesight.llm.word_table import assign_word_ids
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(" \n\x0b\x00aAZ#|é 語\U0001f600", max_size=200) | st.text(),
    max_size=6,
)


def counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    uppercase_chars = re.findall("[A-Z]", text)
    return (
        len(words),
        len(set(words)),
        len(text),
        len(uppercase_chars),
        sum(map(text.count, SYMBOLS)),
    )


def brute_force_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    rows = [
        (inf if doc_id is None else doc_id, text or "", lang or "")
        for doc_id, text, lang in rows
    ]
    min_id_by_text = {text: doc_id for doc_id, text, _ in sorted(rows, reverse=True)}
    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} for index in (1, 2)
    )
    docs_by_lang = {}
    for doc_id, text, lang in rows:
        num_words, num_distinct, num_code_points, num_uppercase, num_symbols = counts(
            text
        )
        failure_flags = (
            num_words < 200,
            2 * num_distinct < num_words,
            100 * num_uppercase > 3 * num_code_points,
            num_symbols,
        )
        failed_filters = {
            name
            for name, fails in zip(
                "ABCDE", [*failure_flags, min_id_by_text[text] < doc_id]
            )
            if fails
        }
        docs_by_lang.setdefault(lang, []).append((doc_id, failed_filters))

    audit_rows, shapley_totals = [], Counter()
    for language, docs in docs_by_lang.items():
        for order in permutations("ABCDE"):
            remaining_docs = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining_docs
                    if name in failed_filters
                ]
                remaining_docs = [doc for doc in remaining_docs if name not in doc[1]]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in docs
                    if name in failed_filters
                ]
                removed_label_counts = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                )
                step_counts = (
                    len(remaining_docs),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                audit_rows.append(
                    (
                        language,
                        "".join(order),
                        step,
                        *step_counts,
                        *removed_label_counts,
                    )
                )
                shapley_totals[language, name] += len(removed_ids)
    return [(*row, shapley_totals[row[0], row[1][row[2] - 1]]) for row in audit_rows]


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_transducer_counts_match_string_functions(texts):
    actual = count_texts(pa.array(texts, pa.string()), SYMBOLS.encode()).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        counts(text or "") for text in texts
    ]


def test_malformed_utf8_does_not_affect_adjacent_texts():
    # Deliberately invalid UTF-8: a truncated sequence, then unexpected continuation bytes.
    actual = count_texts(
        pa.array([b"a\xf0\x9f", b"\x98\x80 \xe8A", b"\x80" * 200]), b""
    )
    assert actual.field("n_code_points").to_pylist() == [2, 5, 200]
    assert actual.field("n_words").to_pylist() == [1, 2, 1]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "\x00", " ", "12345678"])).map("".join),
        max_size=4,
    )
)
def test_hash_collisions_do_not_merge_distinct_words(texts):
    hashed_words = HashedWords.of(pa.array(texts, pa.string()))
    word_ids = assign_word_ids(replace(hashed_words, values=hashed_words.values & 1))
    occurrences = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in WORD_PATTERN.findall(text)
    ]
    assert [occurrences[word_id] for word_id in word_ids] == occurrences and len(
        set(word_ids)
    ) == len(set(occurrences))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_audit_matches_brute_force_on_edge_cases(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("duesight.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    valid_text = generate_text(1, 200).lower()
    texts = [
        valid_text,
        valid_text,
        valid_text.rpartition(" ")[0],
        valid_text.upper(),
        f"{valid_text} {valid_text} {valid_text} |",
        "A" * 3 + "é" * 97,
    ]
    rows = [
        (*row, ["en", None, "", "fr"][n % 4])
        for n, row in enumerate([*enumerate(texts), *make_edge_case_rows()])
    ]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (2, 1, None),
        (None, 1, 1),
        (3, 0, 1),
        (9005, 1, 0),
        (77, 1, 1),
    ]
    for name, table_rows, columns in (
        ("documents", rows, "text lang"),
        ("labels", labels, "quality toxic"),
    ):
        table = pa.table(list(zip(*table_rows)), ["doc_id", *columns.split()])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    actual = queries.filter_interactions(spark, str(tmp_path)).collect()
    assert_same_rows(actual, brute_force_audit(rows, labels))


def test_filter_interactions_query(spark):
    labels = load_dataset_rows("labels", "doc_id", "quality", "toxic")
    expected = brute_force_audit(
        load_dataset_rows("documents", "doc_id", "text", "lang"), labels
    )
    assert_same_rows(
        queries.filter_interactions(spark, get_data_dir("sf0.01")).collect(), expected
    )


def test_supports_custom_filters(spark):
    filters = {"<asks>": "n_symbols > 0", "<terse>": "n_words < 2"}
    docs_df = documents(spark, [(1, "why?"), (2, "why not?"), (3, "no")])
    evaluated_df = judge_by_filters(docs_df, filters, symbols="?")
    audit_df = audit_filter_orders(evaluated_df, list(filters)).filter(
        "filter_order = '<terse><asks>'"
    )
    assert_same_rows(
        audit_df.drop("part", "filter_order").collect(),
        [(1, 1, 2, 0, 1, 3), (2, 0, 1, 1, 1, 3)],
    )
    for invalid_names in ([], ["a", "aa"], list("abcdefgh")):
        with pytest.raises(InvalidRequestError):
            audit_filter_orders(evaluated_df, invalid_names)
