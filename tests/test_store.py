from __future__ import annotations

import pytest

from duesight.errors import InvalidRequestError, MissingTableError
from duesight.operators.relational import aggregate
from duesight.sources.publication import OutputPublisher
from duesight.sources.store import AppendTable, UpsertTable
from tests.rows import values


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k INT, v BIGINT")


def test_append_is_idempotent_per_load_id(spark, tmp_path, pairs):
    table = AppendTable(spark, f"{tmp_path}/a folder", pairs().schema)
    assert table.read().collect() == []
    for load_id in ("2026/06/01 a*", "next", "2026/06/01 a*"):
        table.append(pairs((1, 1), (1, 1)), load_id)
    assert table.read().count() == 4


def test_upsert_keeps_latest_row_per_key(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    table.upsert(pairs((1, 1), (2, 1), (None, 1)), "a")
    table.upsert(pairs((2, -1), (3, None), (None, 2)), "b", removed="v < 0")
    table.upsert(pairs((1, 99)), "a")
    assert values(table.read(), "k", "v") == [(None, 2), (1, 1), (3, None)]
    assert values(
        table.read(matching=pairs((None, 0), (2, 0)).select("k")), "k", "v"
    ) == [(None, 2)]


def test_compaction_preserves_rows_and_applied_load_ids(spark, tmp_path, pairs):
    def merge_load(load_number: int) -> UpsertTable:
        table = UpsertTable(spark, str(tmp_path), ["k"], compact_after=2)
        load_df = pairs((0, 1), (load_number, 1), (load_number, 1))
        table.merge(
            load_df, f"load {load_number}", lambda df: aggregate(df, ["k"], v="sum(v)")
        )
        return table

    *_, table = map(merge_load, [1, 2, 3, 4, 1])
    assert values(table.read(), "k", "v") == [(0, 4), (1, 2), (2, 2), (3, 2), (4, 2)]
    assert len(table.superseded()) == 3


def test_uncommitted_write_is_ignored(spark, tmp_path, pairs, crash):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    table.upsert(pairs((1, 1)), "a")
    with crash(committed=False):
        table.upsert(pairs((1, 2), (2, 2)), "b")
    assert values(table.read(), "k", "v") == [(1, 1)]
    table.upsert(pairs((1, 3)), "b")
    assert values(table.read(), "k", "v") == [(1, 3)]


def test_publisher_preserves_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "values.txt").write_text("mine")
    publisher = OutputPublisher(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        publisher.current()
    publisher.replace(pairs((1, 1)).write.parquet)
    (tmp_path / "current/_notes.txt").write_text("mine")
    publisher.replace(pairs((2, 2)).write.parquet)
    assert values(spark.read.parquet(publisher.current()), "k") == [2]
    assert {
        (tmp_path / name).read_text() for name in ("values.txt", "current/_notes.txt")
    } == {"mine"}


def test_publisher_refuses_to_overwrite_unmanaged_directory(spark, tmp_path, pairs):
    (tmp_path / "current").mkdir()
    with pytest.raises(InvalidRequestError, match="not an earlier output"):
        OutputPublisher(spark, str(tmp_path)).replace(pairs((1, 1)).write.parquet)


def test_partition_overwrite_works_without_existing_output(spark, tmp_path, pairs):
    publisher = OutputPublisher(spark, str(tmp_path))
    for bank_id in (1, 2, 1):
        output_path = publisher.replace(
            pairs((bank_id, bank_id)).write.parquet, f"bank={bank_id}/day=3"
        )
    assert values(spark.read.parquet(output_path), "bank", "day", "v") == [
        (1, 3, 1),
        (2, 3, 2),
    ]
