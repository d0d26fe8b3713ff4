"""Tests that scratch cleanup deletes intermediate tables after use and preserves all other tables."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from duesight.operators import components
from duesight.queries.accounts import borrower_groups
from duesight.scratch import Scratch
from duesight.session import shared_folder
from duesight.sources.files import list_folder


@pytest.fixture
def new_tables(spark) -> Callable[[], list[str]]:
    """Return a function listing the name prefixes of tables added to the shared directory during the test."""
    shared_dir = shared_folder(spark)
    initial_paths = set(list_folder(spark, shared_dir))

    def list_new_table_prefixes() -> list[str]:
        new_paths = set(list_folder(spark, shared_dir)) - initial_paths
        return sorted(path.rpartition("/")[2].rpartition("-")[0] for path in new_paths)

    return list_new_table_prefixes


def test_connected_components_retains_one_edge_table_at_a_time_and_cleans_up(
    spark, monkeypatch, new_tables
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 16)
    with Scratch(spark) as scratch:
        original_save, snapshots = scratch.save, []
        monkeypatch.setattr(
            scratch,
            "save",
            lambda *args: snapshots.append(new_tables()) or original_save(*args),
        )
        result_df = components.connected_components(
            spark.range(60).selectExpr("id AS a", "id + 1 AS b"), scratch
        )

        assert "merges" in snapshots[-1]
        assert (
            max(tables.count("edges") + tables.count("stars") for tables in snapshots)
            == 1
        )
        assert new_tables() == ["components"]
        assert [
            size for _, size in result_df.groupBy("component").count().collect()
        ] == [61]
    assert new_tables() == []


def test_scratch_context_deletes_graph_tables_on_exit(spark, awkward, new_tables):
    with Scratch(spark):
        assert borrower_groups(spark, awkward).collect()
        assert "components" in new_tables()
    assert {"edges", "stars", "merges", "components"}.isdisjoint(new_tables())


def test_failed_job_deletes_only_its_own_tables(spark, new_tables):
    existing_df = Scratch(spark).save(spark.range(3), "earlier")
    with pytest.raises(InterruptedError), Scratch(spark):
        Scratch(spark).save(existing_df, "copy")
        raise InterruptedError("stopped by the test")
    assert new_tables() == ["earlier"] and existing_df.count() == 3
