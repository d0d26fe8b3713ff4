"""Dial totals and the status of each loan's latest voice and broadcast calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import first_by, desc_int_key
from duesight.functions.text import cleaned, normalize_busy_case
from duesight.functions.values import flag, literal
from duesight.operators.attempts import (
    BLAST,
    CHAT,
    LATEST_ATTEMPT_ORDER,
    VOICE,
    Channel,
)
from duesight.operators.relational import Measure, with_columns, top_ranked_per_key
from duesight.rules.matching import Rules, prepare_text

# Keywords that indicate a promise to pay.
PROMISE_KEYWORDS = ("PTP", "PROMISE", "PENDING")

_CODE_KINDS = ("code", "category")
_LATEST_CALL_ORDER = [LATEST_ATTEMPT_ORDER, desc_int_key("queue_id")]
# A one-byte recording counts as neither a connected call nor a missing recording.
_NO_RECORDING = "coalesce(recording, '') = ''"
_LATEST_VOICE_CALL_ORDER = [*_LATEST_CALL_ORDER, "connected", _NO_RECORDING]


def mentions_promise(folded_text: str) -> str:
    """Build a SQL predicate that checks whether the text contains any of the ``PROMISE_KEYWORDS``."""
    return (
        "("
        + " OR ".join(
            f"contains({folded_text}, '{keyword}')" for keyword in PROMISE_KEYWORDS
        )
        + ")"
    )


def dial_totals(channel: Channel) -> Measure:
    """Build a measure of a call channel's total dial attempts and connected and unconnected row counts."""
    return Measure(
        rows=channel.rows,
        aggregates={
            f"{channel.prefix}_attempts": "sum(tries)",
            f"{channel.prefix}_connected_count": f"sum({flag('connected')})",
            f"{channel.prefix}_not_connected_count": f"sum({flag('NOT connected')})",
        },
    )


def get_latest_call_candidates(calls: DataFrame) -> DataFrame:
    """Return each loan's latest voice calls, keeping ties to be broken by code and reason."""
    return top_ranked_per_key(calls, "loanmstid", _LATEST_VOICE_CALL_ORDER)


def with_call_codes(calls: DataFrame, rules: Rules) -> DataFrame:
    """Add each voice call's code and category, in variants without and with a promise time."""
    calls = prepare_text(calls, "outcome_text", "duration")
    for kind in _CODE_KINDS:
        calls = rules.with_winner(
            calls, f"{kind}_rule", f"call_{kind}", unconnected="carrier"
        )
    fallback_text = normalize_busy_case("coalesce(outcome_text, '')")
    calls = with_columns(
        calls,
        own_words=f"if(code_rule IS NULL OR category_rule IS NULL, {fallback_text}, NULL)",
    )
    code_exprs = {}
    for kind in _CODE_KINDS:
        plain_expr = code_exprs[f"plain_{kind}"] = cleaned(
            f"coalesce({kind}_rule, own_words)"
        )
        code_exprs[f"dated_{kind}"] = (
            f"if(connected AND {kind}_rule = 'PTP', 'PTP - Date', {plain_expr})"
        )
    return with_columns(calls, **code_exprs)


LATEST_CALL = Measure(
    rows=VOICE.rows,
    aggregates={
        "voice_call": first_by(
            [
                *_LATEST_CALL_ORDER,
                "connected",
                f"{_NO_RECORDING} AS no_recording",
                "attempt_date",
                "queue_id",
            ],
            [],
        )
    },
    outputs={
        "voice_date": "voice_call.attempt_date",
        "voice_queue_id": "voice_call.queue_id",
        "voice_connected_latest": "voice_call.connected",
        "voice_not_connected_latest": "voice_call.no_recording",
    },
)

# Requires ``with_call_codes``. Tied calls share a queue id and therefore a promise time, which is
# only joined later. Both code variants are aggregated here and ``with_call_responses`` selects one.
LATEST_CALL_CODES = Measure(
    rows=VOICE.rows,
    aggregates={
        "plain_codes": first_by(
            _LATEST_VOICE_CALL_ORDER, ["plain_code", "plain_category", "reason"]
        ),
        "dated_codes": first_by(
            _LATEST_VOICE_CALL_ORDER, ["dated_code", "dated_category", "reason"]
        ),
    },
)

_FLAG_COLUMNS = ("has_paid", "has_denied", "has_ptp")

# Trusted flags of a loan's latest call, aggregated over its call dates joined with ``queue_facts``.
LATEST_CALL_FLAGS = Measure(
    rows="call_date IS NOT NULL",
    aggregates={
        name: f"max_by(if(trusted, {name}, NULL), call_date)"
        for name in (*_FLAG_COLUMNS, "promise_time")
    },
)


def with_call_responses(loans: DataFrame) -> DataFrame:
    """Finalise ``LATEST_CALL`` and any ``LATEST_CALL_CODES`` using that call's trusted response flags."""
    is_undated = "promise_time IS NULL"
    code_exprs = {
        "call_code": f"if({is_undated}, plain_codes.plain_code, dated_codes.dated_code)",
        "call_category": f"if({is_undated}, plain_codes.plain_category, dated_codes.dated_category)",
        "call_reason": f"if({is_undated}, plain_codes.reason, dated_codes.reason)",
    }
    return with_columns(
        loans,
        **{
            f"call_{name}": f"if(voice_date IS NULL, NULL, coalesce({name}, 0))"
            for name in _FLAG_COLUMNS
        },
        call_promise_time="promise_time",
        **(code_exprs if "plain_codes" in loans.columns else {}),
    ).drop("plain_codes", "dated_codes", "promise_time", *_FLAG_COLUMNS)


LATEST_CONNECTED_CALL = Measure(
    rows=f"{VOICE.rows} AND connected",
    aggregates={
        "answered_call": first_by(
            _LATEST_CALL_ORDER, ["conclusion", "recording", "createddate"]
        )
    },
    outputs={
        "createddate": "answered_call.createddate",
        "conclusion": "answered_call.conclusion",
        "recording": "answered_call.recording",
    },
)


def with_blast_codes(
    blasts: DataFrame, rules: Rules, short_call_seconds: float
) -> DataFrame:
    """Add each broadcast call's ``blast_code``, using the raw outcome text unless it is uninformative."""
    is_inconclusive_settlement = (
        f"contains(match_folded, 'SETTLEMENT') AND NOT {mentions_promise('match_folded')} "
        f"AND duration < {literal(short_call_seconds)}"
    )
    code_expr = f"""coalesce(
        if(connected, if({is_inconclusive_settlement}, 'Other', NULL), carrier_rule),
        if(match_folded = '', if(connected, 'No Response', 'No Communication'), outcome_text))"""
    prepared_df = prepare_text(blasts, "outcome_text", "duration")
    coded_df = with_columns(
        rules.with_winner(prepared_df, "carrier_rule", "carrier"), blast_code=code_expr
    )
    return with_columns(coded_df, blast_code=cleaned("blast_code"))


# Requires ``with_blast_codes``.
LATEST_BLAST = Measure(
    rows=BLAST.rows,
    aggregates={
        "blast": first_by(
            [
                *_LATEST_CALL_ORDER,
                "attempt_date",
                "queue_id",
                "connected",
                "blast_code",
            ],
            [],
        ),
        "blast_details": first_by(
            [*_LATEST_CALL_ORDER, "connected", "blast_code"], ["duration", "conclusion"]
        ),
    },
    outputs={
        "blast_date": "blast.attempt_date",
        "blast_queue_id": "blast.queue_id",
        "blast_connected_latest": "blast.connected",
        "blast_code": "blast.blast_code",
        "blast_duration": "blast_details.duration",
        "blast_conclusion": "blast_details.conclusion",
    },
)

CALL_DURATIONS = Measure(
    rows=f"connected AND NOT {CHAT.rows}",
    aggregates={
        "last_call": first_by(
            [LATEST_ATTEMPT_ORDER, "channel_no", desc_int_key("queue_id")], ["duration"]
        ),
        "max_call_duration": "max(coalesce(duration, 0))",
        "max_voice_duration": f"max(if({VOICE.rows}, coalesce(duration, 0), NULL))",
    },
    outputs={
        "last_call_duration": "last_call.duration",
        "max_call_duration": "max_call_duration",
        "max_voice_duration": "max_voice_duration",
    },
)
