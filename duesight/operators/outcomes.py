"""Measures for each loan's best and latest outcomes, computed from classified attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import first_by, desc_int_key, desc_date_key
from duesight.functions.text import is_blank
from duesight.functions.values import flag, literal
from duesight.operators.attempts import (
    CHANNELS,
    CHAT,
    LATEST_ATTEMPT_ORDER,
    VOICE,
    Channel,
    channel_name,
)
from duesight.operators.dispositions import (
    CHAT_PROMISE,
    SOURCE_PRIORITY,
    SOURCE_QUEUE_ID,
)
from duesight.operators.relational import Measure, aggregate

_BEST_ORDER = [
    "rank_val",
    "-connected_flag AS unconnected",
    SOURCE_PRIORITY,
    desc_date_key("attempt_date"),
    "attempt_date",
    desc_int_key(SOURCE_QUEUE_ID),
    f"{SOURCE_QUEUE_ID} AS source_queue_id",
    "channel_no",
    LATEST_ATTEMPT_ORDER,
]
_BEST_COLUMNS = ["disposition", "category", "source_text", "is_ptp_source"]

# Best-ranked outcome. Tie-breakers: connected first, calls before chat, latest date, highest queue id.
BEST_OUTCOME = Measure(
    aggregates={"best": first_by(_BEST_ORDER, _BEST_COLUMNS)},
    outputs={
        "best_disposition": "best.disposition",
        "best_category": "best.category",
        "best_channel": channel_name("best.channel_no"),
        "best_date": "best.attempt_date",
        "best_source_text": "best.source_text",
        "best_is_ptp_source": "best.is_ptp_source",
        "best_queue_id": "best.source_queue_id",
        "best_rank": "best.rank_val",
        "best_connected_flag": "-best.unconnected",
    },
)

# Latest non-blank disposition by date. Tie-breakers: lowest channel number, then latest attempt.
LATEST_OUTCOME = Measure(
    aggregates={
        "latest": first_by(
            [
                desc_date_key("attempt_date"),
                "channel_no",
                LATEST_ATTEMPT_ORDER,
                desc_int_key("queue_id"),
            ],
            ["disposition", "category", "attempt_date"],
            where=f"NOT {is_blank('disposition')}",
        )
    },
    outputs={
        "latest_disposition": "latest.disposition",
        "latest_category": "latest.category",
        "latest_channel": channel_name("latest.channel_no"),
        "latest_date": "latest.attempt_date",
    },
)

_LAST_DAY_ORDER = [
    desc_date_key("attempt_date"),
    "attempt_date",
    "-connected_flag",
    "rank_val",
]


def _last_day_outcome_measure(channel: Channel) -> Measure:
    name = f"{channel.prefix}_latest"
    return Measure(
        rows=channel.rows,
        aggregates={name: first_by(_LAST_DAY_ORDER, ["disposition", "category"])},
        outputs={
            f"{name}_disposition": f"{name}.disposition",
            f"{name}_category": f"{name}.category",
            f"{name}_date": f"{name}.attempt_date",
        },
    )


# Best outcome on each channel's latest attempt date.
LAST_DAY_OUTCOMES = tuple(_last_day_outcome_measure(channel) for channel in CHANNELS)

# Promise dates for the best outcome and the last day's chat outcome, where responses provide one.
PROMISE_DATES = Measure(
    aggregates={
        "best_promise": first_by(_BEST_ORDER, [*_BEST_COLUMNS, "ptp_date"]),
        "chat_promise": first_by(
            _LAST_DAY_ORDER, ["disposition", "category", "ptp_date"], CHAT.rows
        ),
    },
    outputs={
        "best_ptp_date": "best_promise.ptp_date",
        "chat_ptp_date": (
            f"if(chat_promise.disposition = {literal(CHAT_PROMISE)}, chat_promise.ptp_date, NULL)"
        ),
    },
)

# Activity also includes voice calls that were dialled but never assigned a call id.
IS_ACTIVITY = f"(is_attempt OR {VOICE.rows} AND tries > 0)"


def channel_activity_measure(channel: Channel | None = None) -> Measure:
    """Build a measure of row count, connections and last disposition, filtered and prefixed by ``channel`` if set."""
    prefix = f"{channel.prefix}_" if channel else ""
    connected_column = f"{prefix}connected_rows"
    latest_order = [
        desc_date_key("attempt_date"),
        desc_int_key("queue_id", nulls_first=True),
        LATEST_ATTEMPT_ORDER,
    ]
    return Measure(
        rows=f"{IS_ACTIVITY} AND {channel.rows}" if channel else IS_ACTIVITY,
        aggregates={
            f"{prefix}last_date": "max(attempt_date)",
            f"{prefix}row_count": "sum(1)",
            connected_column: f"sum({flag('connected')})",
            f"{prefix}last_attempt": first_by(
                latest_order, ["disposition"], where="is_attempt"
            ),
        },
        outputs={
            f"{prefix}last_date": f"{prefix}last_date",
            f"{prefix}row_count": f"{prefix}row_count",
            connected_column: connected_column,
            f"{prefix}connection_label": (
                f"CASE {connected_column} > 0 WHEN true THEN 'Connected' WHEN false THEN 'Not Connected' END"
            ),
            f"{prefix}ever_connected": f"CAST({connected_column} > 0 AS INT)",
            f"{prefix}last_disposition": f"{prefix}last_attempt.disposition",
        },
    )


def count_outcome_transitions(
    cohort: DataFrame, prior_outcomes: DataFrame, best_outcomes: DataFrame
) -> DataFrame:
    """Count loans per (prior, best) category pair, and how many ranks improved, were unchanged or worsened."""
    loans = cohort.join(prior_outcomes, "loanmstid", "left").join(
        best_outcomes, "loanmstid", "left"
    )
    return aggregate(
        loans,
        ["prior_category", "best_category"],
        loans="count(*)",
        improved="count_if(best_rank < prior_rank)",
        unchanged="count_if(best_rank = prior_rank)",
        worsened="count_if(best_rank > prior_rank)",
    )
