"""Contract tests for how all text operators handle empty input and passthrough columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duesight import InvalidRequestError
from duesight.llm.decontamination import find_contamination
from duesight.llm.filter_audit import audit_filter_orders, judge_by_filters
from duesight.llm.frames import (
    ColumnPassthrough,
    join_counts,
    count_by_key,
    salted_join,
)
from duesight.llm.near_dedup import group_near_duplicates
from duesight.llm.order_minhash import fingerprint_texts
from duesight.llm.packing import pack_documents
from duesight.llm.page_differencing import extract_main_text
from duesight.llm.periodic_runs import find_periodic_runs
from duesight.llm.quality import judge_quality
from duesight.llm.sanitisation import sanitise
from duesight.llm.suffix_array_dedup import remove_repeated_bytes
from duesight.llm.suffix_tree_dedup import remove_repeated_words
from duesight.llm.token_store import TokenStore
from duesight.llm.tokenization import vocabulary_path
from duesight.llm.url_filter import filter_urls
from duesight.scratch import Scratch
from duesight.session import new_work_folder
from duesight.sources.files import exists
from tests.llm.samples import generate_text

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = """
    id_order text_hash text_no copied cut digest first node weight slices slice_no canonical
    possible lines version shared statistics risky row_no piece_no carried_0 a.b `c`
    symbols kmers numbered ring_0 signature counts first_id fails own found
""".split()


def stored_and_read(table):
    store = TokenStore(new_work_folder(table.sparkSession, "tokens"))
    store.write(table, vocabulary_path(), end_id=0)
    return store.read(table.sparkSession)


# Values are (operator, one of its output columns, whether it passes other columns through).
OPERATORS = {
    "repeated bytes": (remove_repeated_bytes, "removed", True),
    "repeated words": (remove_repeated_words, "n_words", True),
    "urls": (lambda table: filter_urls(table, table), "verdict", True),
    "near duplicates": (group_near_duplicates, "kept", True),
    "contamination": (
        lambda table: find_contamination(table, table),
        "contaminated",
        True,
    ),
    "quality": (judge_quality, "quality", True),
    "main text": (extract_main_text, "text", True),
    "personal data": (sanitise, "spans", True),
    "fingerprints": (fingerprint_texts, "fingerprint", True),
    "filters": (judge_by_filters, "failed", True),
    "filter audit": (
        lambda table: audit_filter_orders(judge_by_filters(table), ["A"]),
        "removed",
        False,
    ),
    "periodic runs": (find_periodic_runs, "runs", True),
    "packing": (
        lambda table: pack_documents(table, vocabulary_path(), 2),
        "length",
        False,
    ),
    "token store": (stored_and_read, "start", False),
}


def make_single_row_df(spark, *extra_columns: str):
    columns = {
        "doc_id": F.col("id"),
        "item_id": F.col("id"),
        "text": F.lit(generate_text(1, 50)),
        "url": F.lit("http://a.test/"),
        "html": F.lit("<p>words</p>"),
        "lang": F.lit(None).cast("string"),
    }
    return spark.range(1, numPartitions=1).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine")) | columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_conflicting_columns_and_empty_input(spark, name):
    operator, output_column, preserves_columns = OPERATORS[name]
    input_df = make_single_row_df(spark, *CONFLICTING_COLUMNS, output_column)
    result_df = operator(input_df)
    (row,) = result_df.collect()
    assert (
        result_df.columns.count(output_column) == 1
        and row[output_column] != input_df.first()[output_column]
    )
    assert not preserves_columns or all(
        row[column] == "mine" for column in CONFLICTING_COLUMNS
    )

    empty_df = operator(input_df.limit(0))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_scratch_deletes_only_own_tables_and_restores_session_conf(spark):
    scratch, input_df = Scratch(spark), spark.range(3)
    other_df, dropped_df, retained_df = (
        owner.save(input_df, "test") for owner in (Scratch(spark), scratch, scratch)
    )
    result_df = scratch.conclude(dropped_df, "test", keep=retained_df)
    files_exist = [
        exists(spark, df.inputFiles()[0])
        for df in (other_df, dropped_df, retained_df, result_df)
    ]
    assert files_exist == [True, False, True, True]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_scratch_context_deletes_tables_backing_result(spark):
    external_df = Scratch(spark).save(make_single_row_df(spark), "test")
    with Scratch(spark):
        packed_df = pack_documents(external_df, vocabulary_path(), 2)
        files = packed_df.inputFiles()
        assert files and packed_df.count() == 1
    assert not any(exists(spark, file) for file in files) and external_df.count() == 1


def test_passthrough_handles_duplicate_and_mixed_case_column_names(spark):
    passthrough = ColumnPassthrough(
        spark.sql("SELECT 'a' AS TEXT, 1 AS twin, 2 AS twin, 3 AS Kept"), "text"
    )
    result_df = passthrough.finish(passthrough.rows, kept="upper(text)")
    assert (result_df.columns, result_df.first()) == (
        ["TEXT", "twin", "twin", "kept"],
        ("a", 1, 2, "A"),
    )


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_bytes, remove_repeated_words, group_near_duplicates, sanitise],
)
def test_rejects_invalid_parameter(spark, operator):
    with pytest.raises(InvalidRequestError):
        operator(make_single_row_df(spark), 0)


def test_salted_join_distributes_hot_key_without_aqe(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    facts_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1000) AS k"
    )
    counts_df = count_by_key(facts_df, "k")
    joined_df = salted_join(facts_df, counts_df, "k", weights=counts_df, salt="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7500

    for broadcast_bytes in (0, 1000):
        monkeypatch.setattr("duesight.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
        assert (
            join_counts(
                facts_df, counts_df.filter("k < 5"), "k", salt="id", how="left_anti"
            ).count()
            == 14_940
        )
