"""Tests for the physical plan properties that large runs depend on."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from duesight.operators.relational import aggregate, lookup_join
from duesight.plans.master import account_master
from duesight.plans.report import build_report, checked_report
from duesight.plans.scope import Scope
from duesight.queries import accounts, channels, outcomes, reports, responses
from duesight.queries.inputs import DEFAULT_REQUEST, open_scope, open_sources
from duesight.rules.standard import standard_vocabulary
from tests.comparison import get_data_dir
from tests.rows import sources, values


@pytest.fixture
def large(settings) -> str:
    """Return a small dataset's path, with auto-broadcast disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return get_data_dir("sf0.001")


def plan(rows: DataFrame, mode: str = "simple") -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


@pytest.fixture
def jobs(spark, settings, monkeypatch) -> list[DataFrame]:
    """Disable adaptive query execution (AQE) and record every checkpointed DataFrame."""
    settings({"spark.sql.adaptive.enabled": "false"})
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda rows: checkpointed_dfs.append(rows) or checkpoint(rows),
    )
    return checkpointed_dfs


def count_shuffles(dfs: list[DataFrame]) -> int:
    return sum(plan(df).count("- Exchange") for df in dfs)


def count_table_scans(dfs: list[DataFrame]) -> Counter:
    plan_text = "".join(plan(df, "formatted") for df in dfs)
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan_text))


def get_input_subplan(rows: DataFrame, operator: str) -> str:
    """Return the subtree below the last ``operator`` in the optimised plan."""
    lines = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    start = max(index for index, line in enumerate(lines) if operator in line)
    end = next(
        (
            index
            for index in range(start + 1, len(lines))
            if depths[index] <= depths[start]
        ),
        None,
    )
    return "\n".join(lines[start + 1 : end])


@pytest.mark.parametrize("table", [checked_report, account_master])
def test_report_limits_scans_and_shuffles(spark, large, jobs, monkeypatch, table):
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda rows: pytest.fail("a job only to count rows"),
    )
    jobs.append(table(open_scope(spark, large, DEFAULT_REQUEST)))
    plan_text = "".join(map(plan, jobs))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan_text
    )
    # Only the transcripts are processed outside the JVM.
    assert plan_text.count("Arrow") == 1 and count_shuffles(jobs) <= 13
    scans = count_table_scans(jobs)
    assert (scans["voicebot_history"], scans["responses"], scans.total()) == (3, 2, 14)


@pytest.mark.parametrize("query", [outcomes.daily_dispositions, reports.daily_timeline])
def test_timeline_scans_calls_once(spark, large, jobs, query):
    jobs.append(query(spark, large))
    assert (
        count_table_scans(jobs)["voicebot_history"] == 1 and count_shuffles(jobs) <= 7
    )


def test_answered_filter_runs_before_large_cohort_join(spark, large, jobs):
    latest_df = responses.latest_responses(spark, large)
    assert count_shuffles([*jobs, latest_df]) <= 7
    flags_df = responses.voice_response_flags(spark, large)
    assert re.search("Filter.*answered", get_input_subplan(flags_df, "Join LeftSemi"))


@pytest.mark.parametrize("query", [channels.latest_call, channels.representative_chat])
def test_rules_and_labels_run_after_window_group_limit(spark, large, query):
    df = query(spark, large)
    assert "Contains(" in plan(df) and re.search("WindowGroupLimit.*Partial", plan(df))
    assert not re.search(
        r"Contains\(|upper\(|array_position", get_input_subplan(df, "WindowGroupLimit")
    )


def test_hash_lookup_applies_only_to_unmatched_text(spark, large):
    plan_text = plan(outcomes.attempt_log(spark, large), "formatted")
    assert (
        len(re.findall(r"if \(isnull\(result_key.*pmod\(hash\(result_key", plan_text))
        == 3
    )


@pytest.fixture
def stuck_loan(spark) -> DataFrame:
    """Return a skewed synthetic log of loans 1 to 300, in which loan 1 has a third of the rows."""
    time_expr = "TIMESTAMP_NTZ'2026-06-01' + INTERVAL '1' SECOND * id AS createddate"
    loan_expr = "if(id % 3 = 0, 1, id % 300 + 1) AS loanmstid"
    return spark.range(90_000, numPartitions=1).selectExpr(loan_expr, time_expr)


def test_skewed_loan_is_spread_across_partitions_without_aqe(
    spark, large, jobs, stuck_loan
):
    events_df = Scope(sources(spark, 150), DEFAULT_REQUEST).cohort_events(stuck_loan)
    sizes_df = aggregate(
        events_df,
        ["spark_partition_id() AS part"],
        n="count(*)",
        stuck="count_if(loanmstid = 1)",
    )
    assert (
        sum(values(sizes_df, "n")) == 60_000 and max(values(sizes_df, "stuck")) < 10_000
    )


def test_cohort_is_broadcast_only_within_threshold(spark, settings, stuck_loan):
    for max_rows, is_broadcast in ((150, True), (149, False)):
        settings({"spark.sql.autoBroadcastJoinThreshold": str(8 * max_rows)})
        plan_text = plan(
            Scope(sources(spark, 150), DEFAULT_REQUEST).cohort_events(stuck_loan)
        )
        assert ("BroadcastHashJoin" in plan_text, "lane" in plan_text) == (
            is_broadcast,
            not is_broadcast,
        )


def test_transcripts_are_built_only_when_returned(spark, large, jobs):
    jobs += [
        reports.engagement_indicators(spark, large),
        channels.chat_reply_days(spark, large),
    ]
    assert "Arrow" not in "".join(map(plan, jobs))
    transcripts_df = channels.chat_transcript(spark, large)
    assert "LeftSemi" in get_input_subplan(
        transcripts_df, "MapInArrow"
    ) and "collect_list" not in plan(transcripts_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_join_keys_do_not_cause_partition_skew(spark, settings, large, how):
    settings({"spark.sql.adaptive.enabled": "false"})
    facts_df = spark.range(6400, numPartitions=64).selectExpr(
        "if(id < 0, id, NULL) AS k"
    )
    lookup_df = spark.range(10).selectExpr("nullif(id, 0) AS k")
    sizes_df = aggregate(
        lookup_join(facts_df, lookup_df, ["k"], how),
        ["spark_partition_id() AS part"],
        n="count(*)",
    )
    assert sum(values(sizes_df, "n")) == 6400 and max(values(sizes_df, "n")) < 2000


@pytest.mark.parametrize("standard", [False, True])
@pytest.mark.parametrize("table", [build_report, account_master])
def test_codegen_methods_stay_below_jit_size_limit(spark, large, jobs, table, standard):
    vocabulary = standard_vocabulary(spark) if standard else None
    jobs.append(table(Scope(open_sources(spark, large), DEFAULT_REQUEST, vocabulary)))
    plan_text = "".join(plan(df, "codegen") for df in jobs)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text))) < 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, large):
    plan_text = plan(channels.latest_connected_call(spark, large), "formatted")
    filters, read_schema = re.search(
        r"voicebot_history.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan_text
    ).groups()
    for condition in (
        "EqualTo(bankmstid,53)",
        "LessThan(createddate",
        "GreaterThan(calltried,0)",
    ):
        assert condition in filters
    assert "extracolumn1" not in read_schema


def test_three_channels_share_one_shuffle_with_partial_aggregation(spark, large):
    plan_text = plan(outcomes.best_disposition(spark, large))
    # One shuffle for the attempts and two for the cohort: by account, then by loan.
    assert plan_text.count("- Exchange") == 3
    assert "partial_min" in plan_text and "Window" not in plan_text


def test_base_accounts_uses_one_shuffle(spark, large):
    assert plan(accounts.base_accounts(spark, large)).count("- Exchange") == 1


def test_worklist_applies_group_limit_before_shuffle(spark, large):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(accounts.branch_worklist(spark, large))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations(spark, settings, large, how):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1) AS k", "xxhash64(id) AS v"
    )
    lookup_df = aggregate(spark.range(5_000), ["id AS k"], n="count(*)")
    result_df = aggregate(
        lookup_join(facts_df, lookup_df, ["k"], how), ["k"], v="max(xxhash64(*))"
    )
    result_df.collect()
    assert "skew=true" in plan(result_df)
