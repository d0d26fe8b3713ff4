"""Best outcome of the prior period, with structured responses overriding the call text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import first_by
from duesight.functions.terms import HAS_RECORDING
from duesight.functions.text import trimmed
from duesight.functions.values import literal, one_of
from duesight.operators.attempts import CHAT, VOICE
from duesight.operators.dispositions import (
    CHAT_PROMISE,
    RANKED_AS_DENIED,
    UNRANKED,
    response_label,
    rule_duration,
)
from duesight.operators.relational import Measure, with_columns, project, union_by_name
from duesight.request import Policy
from duesight.rules.labels import Labels
from duesight.rules.matching import Rules, prepare_text

_OUTCOME_COLUMNS = ["prior_rank", "prior_disposition", "prior_category"]

# Best-ranked outcome per loan. Expects the output of ``with_prior_outcome``.
PRIOR_BEST_OUTCOME = Measure(
    rows="prior_rank IS NOT NULL",
    aggregates={"prior_best": first_by([], _OUTCOME_COLUMNS)},
    outputs={column: f"prior_best.{column}" for column in _OUTCOME_COLUMNS},
)


def prior_calls(log: DataFrame, policy: Policy) -> DataFrame:
    """Return dialled voice calls from the allowed campaigns. An empty call id is accepted here."""
    campaign_filter = one_of("campaignmstid", policy.prior_voice_campaigns)
    return log.filter(f"calltried > 0 AND callid IS NOT NULL AND {campaign_filter}")


def prior_messages(log: DataFrame, policy: Policy) -> DataFrame:
    """Return sent messages from the allowed campaigns."""
    campaign_filter = one_of("campaignmstid", policy.prior_chat_campaigns)
    return log.filter(f"{CHAT.is_attempt} AND {campaign_filter}")


def _get_call_outcomes(calls: DataFrame, rules: Rules, policy: Policy) -> DataFrame:
    calls_with_text = with_columns(
        calls, text=trimmed("coalesce(extracolumn1, deposition)")
    )
    empty_text_label = f"if({HAS_RECORDING}, 'No Response', 'No Communication')"
    prepared = prepare_text(calls_with_text, "text", rule_duration("callduration"))
    return project(
        rules.with_winner(prepared, "rule_label", "prior_voice"),
        "loanmstid",
        by_text=f"if(match_folded = '', {empty_text_label}, coalesce(rule_label, text))",
        channel_no=str(VOICE.number),
        queue_id=VOICE.queue_column,
        heeds_response=f"callduration > {literal(policy.trusted_call_seconds)}",
    )


def get_text_outcomes(
    calls: DataFrame, messages: DataFrame, rules: Rules, policy: Policy
) -> DataFrame:
    """Union ``prior_calls`` and ``prior_messages``, with each row's queue id and text outcome (``by_text``)."""
    message_outcomes = project(
        messages,
        "loanmstid",
        by_text="'No Answer'",
        channel_no=str(CHAT.number),
        queue_id=CHAT.queue_column,
        heeds_response="true",
    )
    return union_by_name([_get_call_outcomes(calls, rules, policy), message_outcomes])


def with_prior_outcome(df: DataFrame, labels: Labels) -> DataFrame:
    """Rank the rows from ``get_text_outcomes``, which must include response flags. Other rows get a null rank."""
    response_label_expr = (
        f"if({CHAT.rows}, {response_label(CHAT_PROMISE)}, {response_label('PTP')})"
    )
    results = with_columns(
        df,
        raw_result=f"coalesce(if(heeds_response, {response_label_expr}, NULL), by_text)",
    )
    return project(
        labels.with_entry(results),
        *df.columns,
        prior_rank=f"if(by_text IS NULL, NULL, coalesce(entry.rank_val, {literal(UNRANKED)}))",
        prior_disposition=(
            f"if({RANKED_AS_DENIED}, 'Refused to Pay', coalesce(entry.alias_label, raw_result))"
        ),
        prior_category="coalesce(entry.category, 'Not Categorized')",
    )
