"""Tests that every query with a SQL definition matches it in columns, types and rows."""

from __future__ import annotations

import inspect
from importlib.resources import files

import pytest

from duesight.operators.timeline import day_column, day_heading
from duesight.plans.master import account_master
from duesight.plans.report import build_report
from duesight.queries import (
    accounts,
    channels,
    dialling,
    outcomes,
    payments,
    quality,
    reports,
    responses,
)
from duesight.queries.definitions import load_query_sql
from duesight.queries.inputs import DEFAULT_REQUEST, open_scope
from duesight.rules.standard import build_standard_tables
from duesight.sources.schemas import SOURCE_TABLES, VOCABULARY_TABLES
from duesight.sources.tables import FrameSources, ParquetSources
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, connect_duckdb, get_data_dir

QUERIES = {
    name: query
    for module in (
        accounts,
        channels,
        dialling,
        outcomes,
        payments,
        quality,
        reports,
        responses,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and (files("duesight.queries") / f"sql/{name}.sql").is_file()
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_supplied_tables(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_query_sql(name), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, awkward), load_query_sql(name), awkward)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "source_profile",
        "source_extract",
        "filter_funnel",
        "join_row_count_check",
        "report_pages",
        "borrower_groups",
        "branch_scorecard",
        "all_banks_monthly_report",
        "best_disposition",
        "dialling_list",
        "source_link_audit",
        "balance_reconciliation",
        "recovery_curves",
        "dialler_line_load",
        "daily_timeline",
        "chat_transcript",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {})
    assert_matches_sql(QUERIES[name](spark, data_dir), load_query_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "replied_after_send",
        "payment_attribution",
        "rolling_contact_load",
        "allocation_history",
        "balance_reconciliation",
    ],
)
def test_ordered_queries_match_sql_regardless_of_skew(spark, awkward, hot_keys, name):
    assert_matches_sql(QUERIES[name](spark, awkward), load_query_sql(name), awkward)


@pytest.mark.parametrize(
    "name", ["attempt_log", "period_responses", "latest_call", "daily_timeline"]
)
def test_matches_sql_when_cohort_is_too_large_to_broadcast(
    spark, settings, awkward, hot_keys, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("duesight.operators.lanes.HOT_KEY_SAMPLE", 1)
    assert_matches_sql(QUERIES[name](spark, awkward), load_query_sql(name), awkward)


def test_standard_vocabulary_matches_stored_rule_tables(spark, awkward, tmp_path):
    vocabulary = {
        name: map(tuple, df.collect())
        for name, df in build_standard_tables(spark).items()
    }
    data_dir = write_tables(
        tmp_path, {**generate_edge_case_tables(seed=1), **vocabulary}
    )
    result_df = outcomes.standard_best_disposition(spark, awkward)
    assert_matches_sql(result_df, load_query_sql("best_disposition"), data_dir)


def test_settlement_states_without_register(spark, awkward):
    for data_dir in (awkward, get_data_dir("sf0.01")):
        read = ParquetSources(spark, data_dir).read
        dfs = {
            table.name: read(table) for table in (*SOURCE_TABLES, *VOCABULARY_TABLES)
        }
        result_df = outcomes.settlement_states(spark, FrameSources(spark, dfs))
        assert (
            assert_matches_sql(
                result_df, load_query_sql("spoken_deal_override"), data_dir
            )
            > 0
        )


def test_all_account_master_columns_match_sql(spark, awkward):
    master_df = account_master(open_scope(spark, awkward, DEFAULT_REQUEST))
    sql = load_query_sql("full_master")
    expected_columns = [
        name
        for name, *_ in connect_duckdb(awkward).execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert len(expected_columns) == 92
    assert sorted(master_df.columns) == sorted(expected_columns)
    assert_matches_sql(master_df.select(*expected_columns), sql, awkward)


def test_all_report_columns_match_sql(spark, awkward):
    report_df = build_report(open_scope(spark, awkward, DEFAULT_REQUEST))
    columns_by_heading = {
        day_heading(day): day_column(day) for day in DEFAULT_REQUEST.period.days
    }
    assert len(report_df.columns) == 98
    assert_matches_sql(
        report_df.withColumnsRenamed(columns_by_heading),
        load_query_sql("full_report"),
        awkward,
    )
