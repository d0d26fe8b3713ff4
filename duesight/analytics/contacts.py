"""Contact log analytics: campaigns, channel mix, do-not-disturb contacts and unreachable numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import month_of
from duesight.functions.terms import IS_PROMISE
from duesight.operators.attempts import CHANNELS, CHAT, VOICE
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
    union_by_name,
)
from duesight.operators.responses import explode_by_queue

CAMPAIGN_CHANNELS = (VOICE, CHAT)


def compute_campaign_performance(
    attempts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute attempt volume, connect rate and promises to pay per bank, channel and campaign."""
    campaign_key = ["bankmstid", "channel", "campaignmstid"]
    per_loan = aggregate(
        attempts,
        [*campaign_key, "loanmstid"],
        attempts="count(*)",
        connected_rows="count_if(connected)",
    )
    queue_key = ["channel_no", "queue_id"]
    promise_queue_ids = (
        explode_by_queue(responses.filter(IS_PROMISE)).select(*queue_key).distinct()
    )
    attempts_with_promise = lookup_join(
        attempts, promise_queue_ids, queue_key, "left_semi"
    )
    totals = aggregate(
        union_by_name(
            [
                per_loan,
                attempts_with_promise.select(*campaign_key, "queue_id").distinct(),
            ]
        ),
        campaign_key,
        attempts="sum(attempts)",
        connected_rows="sum(connected_rows)",
        loans="count(loanmstid)",
        promised_queue_ids="count(queue_id)",
    )
    return with_columns(totals, connect_rate="connected_rows / attempts")


def compute_channel_overlap(attempts: DataFrame) -> DataFrame:
    """Count loans per bank, month and combination of channel states (reached, tried or unused)."""
    loan_states = aggregate(
        attempts.filter(all_not_null("bankmstid", "loanmstid", "createddate")),
        ["bankmstid", f"{month_of('createddate')} AS month_start", "loanmstid"],
        **{
            f"{channel.prefix}_state": f"""CASE bool_or(connected) FILTER (WHERE {channel.rows})
                WHEN true THEN 'reached' WHEN false THEN 'tried' ELSE 'unused' END"""
            for channel in CHANNELS
        },
    )
    state_columns = [f"{channel.prefix}_state" for channel in CHANNELS]
    channel_mix = aggregate(
        loan_states, ["bankmstid", "month_start", *state_columns], loans="count(*)"
    )
    return with_columns(
        channel_mix,
        loan_share="loans / sum(loans) OVER (PARTITION BY bankmstid, month_start)",
    )


def get_dnd_loans(loans: DataFrame) -> DataFrame:
    """Return loans flagged do-not-disturb (``own_flag``) and the other loans on the same accounts."""
    account_key = ["bankmstid", "disbursementid"]
    flagged = loans.filter("dnd")
    related_loans = lookup_join(
        loans.filter("dnd IS NOT TRUE"),
        flagged.select(*account_key).distinct(),
        account_key,
        "left_semi",
    )
    return project(
        union_by_name([flagged, related_loans]),
        "loanmstid",
        "disbursementid",
        own_flag="dnd IS TRUE",
    )


def count_dnd_contacts(attempts: DataFrame, loans: DataFrame) -> DataFrame:
    """Count contact attempts on do-not-disturb accounts, per loan and channel."""
    attempt_stats = aggregate(
        attempts,
        ["loanmstid", "channel"],
        attempts="count(*)",
        connected_rows="count_if(connected)",
        first_time="min(createddate)",
        last_time="max(createddate)",
    )
    return attempt_stats.join(get_dnd_loans(loans), "loanmstid").select(
        "loanmstid", "channel", "disbursementid", "own_flag", *attempt_stats.columns[2:]
    )


def find_unreached_streaks(calls: DataFrame) -> DataFrame:
    """Find each loan's streaks of consecutive calling days with no connected call."""
    daily_calls = aggregate(
        calls.filter(all_not_null("loanmstid", "createddate")),
        ["loanmstid", "attempt_date"],
        reached="bool_or(connected)",
        tries="sum(tries)",
    )
    # Window partitions have at most one row per day, so their size is bounded by the date range.
    window = "OVER (PARTITION BY loanmstid ORDER BY attempt_date)"
    with_streak_ids = with_columns(
        daily_calls,
        streak=f"count_if(reached) {window}",
        is_last_day=f"lead(attempt_date) {window} IS NULL",
    )
    return aggregate(
        with_streak_ids.filter("NOT reached"),
        ["loanmstid", "streak"],
        first_date="min(attempt_date)",
        last_date="max(attempt_date)",
        calling_days="count(*)",
        tries="sum(tries)",
        still_open="bool_or(is_last_day)",
    ).drop("streak")
