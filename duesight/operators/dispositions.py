"""Map each attempt's free text to a standard label, rank and category.

Classification is row-wise, so it runs in the scan stage of a batch or streaming query. It adds
``result`` (the cleaned rule outcome), ``disposition``, ``rank_val`` (lower is better),
``category``, ``connected_flag``, ``is_ptp_source`` and ``ptp_date``. PTP stands for promise to
pay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.values import flag, literal, one_of
from duesight.operators.attempts import CHANNELS, CHAT, VOICE, Channel, read_attempts
from duesight.operators.relational import with_columns, lookup_join, union_by_name
from duesight.rules.labels import Labels
from duesight.rules.matching import Rules, prepare_text
from duesight.rules.vocabulary import Vocabulary
from duesight.sources.tables import Sources

UNRANKED = 999.0

# Voice rule results that count as promises to pay, regardless of their alias label.
VOICE_PROMISE_RESULTS = (
    "PTP",
    "PTP - Date",
    "PTP Date",
    "PTP - Token Amount",
    "PTP (Promise to Pay) - Settlement",
    "Promise to Pay",
    "Pay Later",
    "Pending",
)
# Chat promises, from a structured response or from free text. Both have rank 1.
CHAT_PROMISE = "PTP - WhatsApp"
CHAT_PROMISE_RESULTS = (CHAT_PROMISE, "PTP Whatsapp - Free Text")

# Tie-breakers for equally ranked outcomes: calls sort before chat, and only calls are ordered by queue id.
SOURCE_PRIORITY = f"if({CHAT.rows}, 2, 1)"
SOURCE_QUEUE_ID = f"if({CHAT.rows}, NULL, queue_id)"

RANKED_AS_DENIED = "coalesce(entry.rank_name, result) = 'Denied'"
_UNRANKED_CALL_CATEGORY = "if(connected, 'Not Categorized', 'Not Contactable')"


def rule_duration(seconds: str) -> str:
    """Return SQL for the call duration used in rule matching: 0 becomes 1 second and null becomes 0."""
    return f"if({seconds} = 0, 1, coalesce({seconds}, 0))"


def response_label(promise_label: str) -> str:
    """Return SQL mapping response flags to a label, by precedence: paid, denied, promise, otherwise null."""
    return f"""CASE WHEN has_paid = 1 THEN 'Already Paid'
                    WHEN has_denied = 1 THEN 'Refused to pay'
                    WHEN has_ptp = 1 THEN {literal(promise_label)} END"""


def _prepare_outcome_text(attempts: DataFrame, channel: Channel) -> DataFrame:
    return prepare_text(
        attempts,
        "outcome_text",
        "NULL" if channel is CHAT else rule_duration("duration"),
    )


def match_rules(attempts: DataFrame, channel: Channel, rules: Rules) -> DataFrame:
    """Add ``rule_label``: the disposition of each attempt's highest-priority matching rule, or null."""
    return rules.with_winner(
        _prepare_outcome_text(attempts, channel), "rule_label", *channel.rule_sets
    )


def classify(
    attempts: DataFrame, channel: Channel, vocabulary: Vocabulary
) -> DataFrame:
    """Classify one channel's attempts by their text alone."""
    fallback_expr = (
        _unmatched_chat_text(answered="false")
        if channel is CHAT
        else "coalesce(outcome_text, '')"
    )
    results = vocabulary.with_result(
        _prepare_outcome_text(attempts, channel), channel.rule_sets, fallback_expr
    )
    if channel is not CHAT:
        return _label_calls(results, channel)
    return _label_messages(
        results, connected="match_folded <> ''", ptp_date="CAST(NULL AS DATE)"
    )


def read_classified(
    sources: Sources, vocabulary: Vocabulary, channels: Iterable[Channel] = CHANNELS
) -> DataFrame:
    """Read, classify and union the attempts on ``channels`` for all banks and dates."""
    return union_by_name(
        classify(read_attempts(sources, [channel]), channel, vocabulary)
        for channel in channels
    )


def _unmatched_chat_text(answered: str) -> str:
    return f"if(match_folded = '', if({answered}, 'Not Categorized', 'No Answer'), outcome_text)"


def chat_text_result(answered: str) -> str:
    """Return SQL for a message's result: the rule label, else its text, else a default based on ``answered``."""
    return f"coalesce(rule_label, {_unmatched_chat_text(answered)})"


def _label_calls(results: DataFrame, channel: Channel) -> DataFrame:
    label = "coalesce(entry.alias_label, entry.ranked_label, if(connected, 'Other', 'No Answer'))"
    if channel is VOICE:
        is_ptp_source = flag(one_of("result", VOICE_PROMISE_RESULTS))
    else:
        is_ptp_source = "0"
        is_promise = (
            f"startswith(result, 'PTP - ') AND result <> {literal(CHAT_PROMISE)}"
        )
        label = f"if({is_promise}, 'PTP', {label})"
    return with_columns(
        results,
        connected_flag=flag("connected"),
        disposition=label,
        rank_val=f"coalesce(entry.rank_val, {literal(UNRANKED)})",
        category=f"coalesce(entry.category, {_UNRANKED_CALL_CATEGORY})",
        is_ptp_source=is_ptp_source,
        ptp_date="CAST(NULL AS DATE)",
    )


def _label_messages(results: DataFrame, connected: str, ptp_date: str) -> DataFrame:
    is_promise = one_of("result", CHAT_PROMISE_RESULTS)
    return with_columns(
        results,
        connected_flag=flag(connected),
        disposition=f"""CASE WHEN {RANKED_AS_DENIED} THEN 'Refused to Pay'
                             WHEN {is_promise} THEN result
                             ELSE coalesce(entry.alias_label, raw_result) END""",
        rank_val=f"""CASE WHEN {RANKED_AS_DENIED} THEN 7D
                          WHEN {is_promise} THEN 1D
                          ELSE coalesce(entry.rank_val, if({connected}, 9D, 10.9D)) END""",
        category=f"""CASE WHEN {RANKED_AS_DENIED} OR {is_promise} THEN 'Positive'
                          WHEN entry.category IS NOT NULL THEN entry.category
                          ELSE if({connected}, 'Not Categorized', 'Positive') END""",
        is_ptp_source="0",
        ptp_date=ptp_date,
    )


def relabel_dated_voice_promises(
    classified: DataFrame, flags: DataFrame, labels: Labels
) -> DataFrame:
    """Relabel calls classified as 'PTP' to 'PTP - Date' when a response provides a promise date."""
    joined = lookup_join(
        classified, flags.select("queue_id", "promise_time"), ["queue_id"]
    )
    df = labels.look_up(joined, "'PTP Date'", into="dated")
    has_date = "result = 'PTP' AND promise_time IS NOT NULL"
    return with_columns(
        df,
        disposition=f"if({has_date}, 'PTP - Date', disposition)",
        rank_val=f"if({has_date}, coalesce(dated.own_rank, {literal(UNRANKED)}), rank_val)",
        category=f"if({has_date}, coalesce(dated.own_category, {_UNRANKED_CALL_CATEGORY}), category)",
        ptp_date=f"if({has_date}, {day_of('promise_time')}, NULL)",
    ).drop("promise_time", "dated")


def classify_answered_messages(
    messages: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Classify sent messages joined to their response flags. A response overrides the text."""
    response_label_expr = response_label(CHAT_PROMISE)
    outcomes = with_columns(
        match_rules(messages, CHAT, vocabulary.rules),
        raw_result=f"coalesce({response_label_expr}, {chat_text_result(answered='responded')})",
    )
    return _label_messages(
        vocabulary.labels.with_entry(outcomes),
        connected="responded OR match_folded <> ''",
        ptp_date=f"if({response_label_expr} = {literal(CHAT_PROMISE)}, {day_of('promise_time')}, NULL)",
    )
