"""Measure how well the vocabulary covers the outcome texts in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.text import extract_carrier_code, folded
from duesight.functions.values import literal
from duesight.operators.attempts import CHANNELS, CHAT
from duesight.operators.dispositions import rule_duration
from duesight.operators.relational import aggregate, with_columns, project
from duesight.rules.matching import JoinedRules, prepare_text

# True for a classified attempt whose text matches neither a rule nor a ranking list entry.
IS_UNRECOGNISED = "(rule_label IS NULL AND entry.rank_val IS NULL)"


def count_rule_hits(attempts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count the attempts that each rule matches, and those for which it is the first match.

    A rule with no matches is unused. A rule that matches but is never first is shadowed.
    """
    rule_sets = sorted(
        {rule_set for channel in CHANNELS for rule_set in channel.rule_sets}
    )
    when_clauses = " ".join(
        f"WHEN {channel.rows} THEN if(connected, {', '.join(map(literal, channel.rule_sets))})"
        for channel in CHANNELS
    )
    duration_expr = f"if({CHAT.rows}, NULL, {rule_duration('duration')})"
    # Texts repeat heavily, so evaluate each rule once per distinct input rather than per attempt.
    distinct_inputs_df = aggregate(
        attempts_df,
        [
            f"CASE {when_clauses} END AS rule_set",
            "outcome_text",
            f"{duration_expr} AS duration",
        ],
        attempts="count(*)",
    )
    prepared_df = prepare_text(distinct_inputs_df, "outcome_text", "duration")
    matched_df = JoinedRules(rules_df).with_matches(prepared_df, "rule_set")
    hits_df = aggregate(
        matched_df.selectExpr(
            "posexplode_outer(matches.rule_no) AS (place, rule_no)", "attempts"
        ),
        ["rule_no"],
        matched_rows="sum(attempts)",
        won_rows="sum(attempts) FILTER (WHERE place = 0)",
    )
    return project(
        rules_df.filter(rules_df["rule_set"].isin(rule_sets)).join(
            hits_df, "rule_no", "left"
        ),
        "rule_no",
        "rule_set",
        matched_rows="coalesce(matched_rows, 0)",
        won_rows="coalesce(won_rows, 0)",
    )


def find_unrecognised_texts(classified_df: DataFrame) -> DataFrame:
    """Find the texts of classified attempts that match neither a rule nor a ranking list entry."""
    flagged_df = with_columns(classified_df, unknown=IS_UNRECOGNISED)
    # A filter would be pushed down below the classifier and duplicate its work in every rule. Instead,
    # collapse recognised texts into one group per channel and drop it after the aggregation.
    per_loan_df = aggregate(
        flagged_df,
        [
            "channel",
            f"if(unknown, {folded('result')}, NULL) AS text_key",
            "if(unknown, loanmstid, NULL) AS loanmstid",
        ],
        attempts="count_if(unknown)",
        first_seen="min(createddate)",
        last_seen="max(createddate)",
    )
    return aggregate(
        per_loan_df.filter("attempts > 0"),
        ["channel", "text_key"],
        attempts="sum(attempts)",
        loans="count(loanmstid)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )


def count_carrier_failures(calls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count unconnected attempts and their distinct loans per channel and carrier code."""
    failures_df = aggregate(
        calls_df.filter("NOT connected"),
        ["channel", f"{extract_carrier_code(folded('outcome_text'))} AS carrier_code"],
        attempts="count(*)",
        loans="count(DISTINCT loanmstid)",
    )
    labels_df = aggregate(
        rules_df.filter("rule_set = 'carrier' AND match_kind = 'code'"),
        ["keyword AS carrier_code"],
        carrier_label="min_by(disposition, rule_no)",
    )
    labelled_df = failures_df.join(labels_df, "carrier_code", "left")
    return labelled_df.select(
        "channel", "carrier_code", "carrier_label", "attempts", "loans"
    )
