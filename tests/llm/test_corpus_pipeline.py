"""Per-stage and end-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    generate_article,
    documents,
    library,
    encode_with_reference_tokenizer,
    generate_text,
)

BENCHMARK_QUESTION = generate_text(77, 15)
LONG_ARTICLE = generate_article(5000, lines=3000)
INPUT_ROWS = [
    (1, generate_article(100)),
    (2, generate_article(100)),
    (3, f"{generate_article(100)} And so on."),
    *[(4, generate_article(200))] * 2,
    (5, f"{generate_article(300)}\nThe {BENCHMARK_QUESTION}."),
    (6, f"{generate_article(400)}\nThe Annabel of ann@mail.test and a."),
    (7, generate_article(500).upper().replace(" ", "!! ")),
    (8, None),
    (9, ""),
    (10, LONG_ARTICLE),
    (None, generate_article(600)),
]
EXPECTED_RETAINED_DOCS = {
    1: generate_article(100),
    4: generate_article(200),
    6: f"{generate_article(400)}\nThe <TERM> of <EMAIL> and a.",
    10: LONG_ARTICLE,
    None: generate_article(600),
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "kept": F.lit("mine"),
        "spans": F.expr("int(NULL)"),
    }
    documents(spark, INPUT_ROWS).withColumns(extra_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, [(1, BENCHMARK_QUESTION)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_packs_retained_documents(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(
            docs_df.collect()
        ) or stage(spark, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.piece
    )

    assert [sorted(row.doc_id or 0 for row in rows) for rows in stage_inputs[1:]] == [
        [0, 1, 2, 3, 4, 4, 5, 6, 10],
        [0, 1, 4, 5, 6, 10],
        [0, 1, 4, 6, 10],
        [0, 1, 4, 6, 10],
    ]
    assert all(
        row[2:] == (len(row.text), "mine", None)
        for rows in stage_inputs[1:]
        for row in rows
    )
    for doc_id, text in EXPECTED_RETAINED_DOCS.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        ).tolist()
        assert (library().decode(token_ids[:-1]), token_ids[-1]) == (text, 2)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_retain_null_and_empty_texts(spark, folder, name):
    rows = [(1, None), (2, ""), (3, " \n"), (None, None)]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), folder
    )
    if name == "packing":
        rows = [
            (doc_id, len(encode_with_reference_tokenizer(text, 2)))
            for doc_id, text in rows
        ]
        result_df = result_df.select("doc_id", "length")
    assert_same_rows(result_df.collect(), rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
