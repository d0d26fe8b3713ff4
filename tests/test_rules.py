from __future__ import annotations

import math
import re
from itertools import product

import pytest

from duesight.functions.text import WHITE_SPACE
from duesight.functions.values import literal
from duesight.queries import channels, outcomes
from duesight.queries.definitions import load_query_sql
from duesight.rules import standard
from duesight.rules.labels import Labels
from duesight.rules.matching import JoinedRules, Rule, Rules, prepare_text
from duesight.sources.schemas import ALIASES, RANKING, RULES
from duesight.sources.tables import ParquetSources
from tests.awkward_data import EDGE_CASE_TEXTS, generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_blast_call,
    make_voice_call,
    make_df,
    make_chat_send,
    sources,
    values,
)


def rule_matches(rule: Rule, text: str | None, duration: float | None) -> bool:
    normalized = (text or "").strip(WHITE_SPACE).upper()
    match_by_kind = {
        "contains": rule.keyword in normalized,
        "equals": rule.keyword == normalized,
        "code": rule.keyword
        == re.sub("[^A-Z0-9]", "", normalized.lstrip("0123456789")),
        "exact": rule.keyword == text,
    }
    duration_matches = (
        rule.shorter_than is None
        or duration is not None
        and duration < rule.shorter_than
    )
    return (
        match_by_kind.get(rule.match_kind, False)
        and (rule.also_keyword or "") in normalized
        and duration_matches
    )


def assert_rules_agree_with_brute_force(spark, rules_df, rule_sets, texts):
    sorted_rules = sorted(Rule(*row) for row in rules_df.collect())
    rules = Rules.load(rules_df)
    cases_df = spark.createDataFrame(
        list(product(texts, [None, 59.0, 60.0])), "t STRING, d DOUBLE"
    )
    cases_df = prepare_text(cases_df.coalesce(1), "t", "d")
    for rule_set in rule_sets:
        result_df = JoinedRules(rules_df).with_matches(
            rules.with_winner(cases_df, "winner", rule_set), literal(rule_set)
        )
        rows = result_df.select("t", "d", "winner", "matches.rule_no").collect()
        assert len(rows) == 3 * len(texts)
        for text, duration, winner, rule_numbers in rows:
            expected_matches = [
                rule
                for rule in sorted_rules
                if rule.rule_set == rule_set and rule_matches(rule, text, duration)
            ]
            assert rule_numbers == [rule.rule_no for rule in expected_matches]
            assert winner == (
                expected_matches[0].disposition if expected_matches else None
            )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_matching_rule_takes_precedence(spark, seed):
    rules_df = make_df(
        spark, RULES, generate_edge_case_tables(seed)["disposition_rules"]
    )
    assert_rules_agree_with_brute_force(
        spark, rules_df, ["chat", "carrier", "no such set"], EDGE_CASE_TEXTS
    )


def test_standard_rules_match_brute_force_for_each_keyword(spark):
    rules_df = standard.build_standard_tables(spark)[RULES.name]
    all_rules = rules_df.collect()
    for rule_set in standard.RULE_SETS:
        rules_in_set = (rule for rule in all_rules if rule.rule_set == rule_set)
        texts = {
            f"{rule.keyword} {rule.also_keyword or ''}".strip() for rule in rules_in_set
        }
        assert_rules_agree_with_brute_force(spark, rules_df, [rule_set], texts)


@pytest.mark.parametrize(
    ("rule_set", "text", "label"),
    [
        ("voice_connected", "refused to promise", "Refused to pay"),
        ("voice_connected", "already paid, so denied", "Already Paid"),
        ("voice_connected", "insurance payment dispute", "Payment Dispute"),
        ("voice_connected", "greeting/confirmation", "Greeting/Confirmation"),
        ("voice_connected", "not confirmed", "PTP"),
        ("voice_connected", "token for settlement pending", "PTP - Token Amount"),
        ("call_code", "token for settlement pending", "PTP - Settlement"),
        ("voice_unconnected", "04_NetworkCongestion", "Network Congestion"),
        ("voice_unconnected", "heavy network congestion", "No Answer"),
        ("voice_unconnected", "busy or switched off", "Not Reachable / Out of Network"),
        ("chat", "busy or switched off", "Busy"),
        ("chat", "dispute pending", "PTP Whatsapp - Free Text"),
        ("blast_connected", "dispute pending", "Dispute"),
    ],
)
def test_standard_rule_precedence(spark, rule_set, text, label):
    rules = standard.standard_vocabulary(spark).rules
    input_df = prepare_text(spark.range(1), literal(text))
    assert rules.with_winner(input_df, "winner", rule_set).first().winner == label


def test_every_standard_alias_maps_to_a_ranked_label():
    ranked_labels = {
        label.upper()
        for _, _, labels in standard.DISPOSITION_RANKING
        for label in labels
    }
    assert {label.upper() for label in standard.LABEL_ALIASES} <= ranked_labels
    assert set(" ".join(standard.RULE_SETS.values()).split()) == set(
        standard.RULES_BY_TOPIC
    )


def make_large_rule_table() -> list[tuple]:
    match_kinds = ["contains", "equals", "code", "exact"]
    rule_sets = ["chat", "carrier", "voice_connected"]
    extra_rules = [
        (
            10_000 + n,
            rule_sets[n % 3],
            match_kinds[n % 4],
            f"K{n}",
            None,
            60.0 if n % 5 == 0 else None,
            f"L{n}",
        )
        for n in range(6000)
    ]
    return [*generate_edge_case_tables(seed=1)["disposition_rules"], *extra_rules]


def test_large_rule_table_falls_back_to_join(spark):
    rules_df = make_df(spark, RULES, make_large_rule_table())
    assert isinstance(Rules.load(rules_df), JoinedRules)
    texts = [*EDGE_CASE_TEXTS, "ok k5400, k12", "k5997", "K5991", "k5991", "07_k-5998"]
    assert_rules_agree_with_brute_force(spark, rules_df, ["chat", "carrier"], texts)


@pytest.mark.parametrize("query", [outcomes.best_disposition, channels.latest_call])
def test_queries_match_sql_with_large_rule_table(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        {
            **generate_edge_case_tables(seed=1),
            "disposition_rules": make_large_rule_table(),
        },
    )
    assert (
        assert_matches_sql(
            query(spark, data_dir), load_query_sql(query.__name__), data_dir
        )
        > 0
    )


def test_joined_label_lookup_matches_inline_lookup(spark, awkward):
    parquet_sources = ParquetSources(spark, awkward)
    lookup_dfs = parquet_sources.read(ALIASES), parquet_sources.read(RANKING)
    labels_df = parquet_sources.read(RULES).select("disposition")
    inline_rows = Labels(*lookup_dfs).look_up(labels_df, "disposition").collect()
    joined_rows = (
        Labels(*lookup_dfs, max_inline=3).look_up(labels_df, "disposition").collect()
    )
    assert any(row.entry for row in inline_rows)
    assert_same_rows(joined_rows, inline_rows)


@pytest.mark.parametrize("label", ["x", "x" * 60_000], ids=["short", "very long"])
def test_lookup_handles_non_finite_ranks_and_long_labels(spark, label):
    ranking_rows = [
        (1, label, math.nan, "a"),
        (2, label, math.inf, "b"),
        (3, "y", math.nan, "c"),
    ]
    ranking_df = make_df(spark, RANKING, ranking_rows)
    result_df = Labels(make_df(spark, ALIASES, []), ranking_df).look_up(
        ranking_df, "disposition"
    )
    expected = [(math.inf, "b"), (math.inf, "b"), (math.nan, "c")]
    assert_same_rows(
        result_df.select("entry.rank_val", "entry.category").collect(), expected
    )


def test_standard_labels_for_voice_calls(spark):
    unconnected = {"recording": None}
    cases = [
        ("promise to pay", {}, ("Follow-up Required", 3, "Positive", 1)),
        ("pay later:", {}, ("Pay Later", 1, "Positive", 0)),
        ("", {"deposition": "ptp"}, ("No Response", 10.9, "Positive", 0)),
        (None, {"deposition": "ptp"}, ("Follow-up Required", 3, "Positive", 1)),
        ("Settlement", {"callduration": 59.0}, ("Other", 9, "Not Categorized", 0)),
        ("Settlement", {"callduration": 60.0}, ("Settlement", 2, "Positive", 0)),
        ("refused", {}, ("Denied", 7, "Positive", 0)),
        ("ask my brother", {}, ("Other", 9, "Not Categorized", 0)),
        ("xyz", {}, ("Other", 999, "Not Categorized", 0)),
        ("08_SwitchedOff", unconnected, ("Switched Off", 14, "Not Contactable", 0)),
        (
            "phone switched off",
            unconnected,
            ("Not Reachable / Out of Network", 14, "Not Contactable", 0),
        ),
        (
            None,
            {**unconnected, "deposition": "ptp"},
            ("NO ANSWER", 13, "Not Contactable", 0),
        ),
        ("xyz", unconnected, ("No Answer", 999, "Not Contactable", 0)),
    ]
    calls = [
        make_voice_call(1, queue_id, text, **overrides)
        for queue_id, (text, overrides, _) in enumerate(cases)
    ]
    result_df = outcomes.voice_dispositions(
        spark, sources(spark, 1, voicebot_history=calls)
    )
    columns = (
        "voicebotqueueid",
        "disposition",
        "rank_val",
        "category",
        "is_ptp_source",
    )
    assert [row[1:] for row in values(result_df, *columns)] == [
        expected for *_, expected in cases
    ]


def test_standard_labels_for_chat_messages(spark):
    cases = {
        "I promise": ("PTP Whatsapp - Free Text", 1, "Positive", 1),
        "denied": ("Refused to Pay", 7, "Positive", 1),
        "pay later:": ("pay later:", 1, "Positive", 1),
        "xyz": ("xyz", 9, "Not Categorized", 1),
        None: ("No Answer", 13, "Not Contactable", 0),
    }
    messages = [
        make_chat_send(1, queue_id, text) for queue_id, text in enumerate(cases)
    ]
    result_df = outcomes.chat_dispositions(
        spark, sources(spark, 1, whatsapp_history=messages)
    )
    columns = (
        "whatsappqueueid",
        "disposition",
        "rank_val",
        "category",
        "connected_flag",
    )
    assert [row[1:] for row in values(result_df, *columns)] == list(cases.values())


def test_standard_labels_for_blast_calls(spark):
    calls = [
        make_blast_call(1, 1, "ptp token"),
        make_blast_call(1, 2, "Blaster Completed"),
        make_blast_call(1, 3, callconnected=None),
    ]
    result_df = outcomes.blast_dispositions(
        spark, sources(spark, 1, blaster_history=calls)
    )
    assert values(
        result_df, "blasterqueueid", "disposition", "rank_val", "category"
    ) == [
        (1, "PTP", 3, "Positive"),
        (2, "No Response", 10.9, "Positive"),
        (3, "No Answer", 13, "Not Contactable"),
    ]
