"""Tests for the compressed token store: round trips, random access and corruption detection."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from duesight import InvalidRequestError
from duesight.llm import queries
from duesight.llm.token_store import HEADER, TokenStore
from duesight.llm.tokenization import vocabulary_path
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    compute_checksum,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)

SHORT_ROWS = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(600)]


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def create_token_store(
    spark, base_dir: Path, rows: list, end_id: int = 0
) -> TokenStore:
    store = TokenStore(str(base_dir / "store"))
    store.write(
        documents(spark, rows), vocabulary_path(), end_id, dictionary_bytes=16 << 10
    )
    return store


def test_round_trip_across_shards_preserves_rows_in_id_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*make_edge_case_rows(), *SHORT_ROWS[:50]]
    actual = sorted(
        create_token_store(spark, tmp_path, rows).read(spark).collect(),
        key=lambda row: row.start,
    )
    assert len(list(tmp_path.glob("store/shards/*.bin"))) > 1
    assert_same_rows(
        [(row.doc_id, *unpack_token_ids(row)) for row in actual],
        [(doc_id, *encode_with_reference_tokenizer(text, 0)) for doc_id, text in rows],
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


def test_reads_documents_by_id_and_dictionary_improves_compression(spark, tmp_path):
    store = create_token_store(spark, tmp_path, SHORT_ROWS)
    actual = {
        row.doc_id: unpack_token_ids(row)
        for row in store.read(spark, "doc_id IN (3, 4, 500)").collect()
    }
    assert actual == {
        doc_id: encode_with_reference_tokenizer(SHORT_ROWS[doc_id][1], 0)
        for doc_id in (3, 4, 500)
    }

    token_buffers = (
        np.array(encode_with_reference_tokenizer(text, 0), "<u2").tobytes()
        for _, text in SHORT_ROWS
    )
    size_without_dictionary = sum(
        len(zstandard.compress(buffer)) for buffer in token_buffers
    )
    assert (
        store.index(spark).groupBy().sum("size").first()[0]
        < 0.8 * size_without_dictionary
    )


def test_supports_32_bit_ids_and_corpus_too_small_for_dictionary_training(
    spark, tmp_path
):
    store = create_token_store(spark, tmp_path, [(1, "one line")], end_id=70_000)
    assert unpack_token_ids(
        store.read(spark).first()
    ) == encode_with_reference_tokenizer("one line", 70_000)
    with pytest.raises(InvalidRequestError, match="already exists"):
        create_token_store(spark, tmp_path, [])


def test_detects_corruption_and_ignores_orphaned_shards(spark, tmp_path):
    store = create_token_store(spark, tmp_path, SHORT_ROWS[:40])
    shard = next(tmp_path.glob("store/shards/*.bin"))
    shard.with_name("00000000-lost.bin").write_bytes(b"what a lost task left")
    assert store.read(spark).count() == 40

    # Deliberately corrupt the shard: first its last byte, then its header.
    original_bytes = shard.read_bytes()
    shard.write_bytes(original_bytes[:-1] + bytes([original_bytes[-1] ^ 1]))
    with pytest.raises(Exception, match="checksum"):
        store.read(spark).collect()
    shard.write_bytes(
        original_bytes[: HEADER.size - 32] + bytes(32) + original_bytes[HEADER.size :]
    )
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        store.read(spark).collect()


def test_stored_tokens_query(spark):
    expected, start = [], 0
    for doc_id, text in sorted(load_dataset_rows("documents", "doc_id", "text")):
        token_ids = encode_with_reference_tokenizer(text, 0)
        expected.append((doc_id, start, len(token_ids), compute_checksum(token_ids)))
        start += len(token_ids)
    assert_same_rows(
        queries.stored_tokens(spark, get_data_dir("sf0.01")).collect(), expected
    )
