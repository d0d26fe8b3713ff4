"""Operators for outbound chat messages and inbound customer replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.ordering import first_by, desc_int_key, true_first_key
from duesight.functions.terms import IS_CUSTOMER_LINE
from duesight.functions.text import cleaned, is_blank
from duesight.functions.values import flag
from duesight.operators.attempts import CHAT, LATEST_ATTEMPT_ORDER
from duesight.operators.concatenation import concat_by_key
from duesight.operators.dispositions import (
    CHAT_PROMISE,
    chat_text_result,
    response_label,
)
from duesight.operators.relational import (
    Measure,
    all_not_null,
    with_columns,
    top_ranked_per_key,
    project,
)
from duesight.operators.sequences import first_after
from duesight.rules.labels import Labels

_SEPARATOR = " | "

# Requires response flags. A response implies the message was read, and a read implies delivery.
CHAT_FUNNEL = Measure(
    rows=CHAT.rows,
    aggregates={
        "chat_attempts": "sum(1)",
        "chat_delivered_count": f"sum({flag('connected OR responded OR isdelivered')})",
        "chat_read_count": f"sum({flag('connected OR responded')})",
        "chat_connected_count": f"sum({flag('connected OR responded')})",
    },
)


_MESSAGE_PRIORITY_ORDER = [
    "CASE WHEN responded THEN 0 WHEN seen AND silent THEN 1 WHEN NOT silent THEN 2 ELSE 3 END",
    LATEST_ATTEMPT_ORDER,
    true_first_key("silent"),
    "seen",
    desc_int_key("queue_id"),
]


def with_chat_state(messages: DataFrame) -> DataFrame:
    """Add the flags ``silent`` (blank outcome text) and ``seen`` (connected or delivered)."""
    return with_columns(
        messages,
        silent=is_blank("outcome_text"),
        seen="coalesce(connected OR isdelivered, false)",
    )


def get_top_priority_messages(messages: DataFrame) -> DataFrame:
    """Return each loan's messages that tie for ``REPRESENTATIVE_CHAT``. Requires response flags."""
    return top_ranked_per_key(
        with_chat_state(messages), "loanmstid", _MESSAGE_PRIORITY_ORDER
    )


def with_chat_labels(messages: DataFrame, labels: Labels) -> DataFrame:
    """Add ``chat_label`` to messages that have response flags and a rule label.

    Labels found in the ranking list use its canonical spelling. Aliases are not resolved.
    """
    text_result = chat_text_result(answered="responded OR replied")
    labelled_df = with_columns(
        messages,
        chat_result=cleaned(f"coalesce({response_label(CHAT_PROMISE)}, {text_result})"),
    )
    enriched_df = labels.look_up_key(labelled_df, "upper(chat_result)", into="listing")
    return with_columns(
        enriched_df, chat_label="coalesce(listing.listed_label, chat_result)"
    )


# Requires response flags and ``with_chat_state``. Selects the loan's most informative message, not its latest.
REPRESENTATIVE_CHAT = Measure(
    rows=CHAT.rows,
    aggregates={
        "chat": first_by(
            [*_MESSAGE_PRIORITY_ORDER, "attempt_date", "queue_id"],
            ["isread", "isdelivered"],
        )
    },
    outputs={
        "chat_date": "chat.attempt_date",
        "chat_queue_id": "chat.queue_id",
        "chat_isread": "chat.isread",
        "chat_isdelivered": "chat.isdelivered",
    },
)

# Also requires ``with_chat_labels``.
REPRESENTATIVE_CHAT_LABEL = Measure(
    rows=CHAT.rows,
    aggregates={
        "labelled": first_by(
            _MESSAGE_PRIORITY_ORDER, ["isread", "isdelivered", "chat_label", "reason"]
        )
    },
    outputs={"chat_label": "labelled.chat_label", "chat_reason": "labelled.reason"},
)


def customer_lines(chat_lines: DataFrame) -> DataFrame:
    """Filter to customer chat lines with a non-null loan id and timestamp."""
    return chat_lines.filter(
        f"{IS_CUSTOMER_LINE} AND {all_not_null('loanmstid', 'messagedate')}"
    )


def transcripts(
    chat_lines: DataFrame, keys: Sequence[str] = ("loanmstid",)
) -> DataFrame:
    """Concatenate each loan's ``customer_lines`` into a transcript, ordered by timestamp, then content.

    Each transcript is a single value built by one task, so filter to the required loans first.
    """
    transcripts_df = concat_by_key(
        chat_lines, list(keys), ["messagedate"], "content", _SEPARATOR
    )
    return transcripts_df.toDF(*keys, "all_messages", "line_count")


def build_daily_transcripts(chat_lines: DataFrame) -> DataFrame:
    """Build ``transcripts`` per loan and day."""
    dated_lines = with_columns(chat_lines, reply_date=day_of("messagedate"))
    return transcripts(dated_lines, ["loanmstid", "reply_date"]).withColumnRenamed(
        "all_messages", "messages"
    )


def get_reply_days(chat_lines: DataFrame) -> DataFrame:
    """Return the distinct loan and reply date pairs in ``customer_lines``."""
    return project(chat_lines, "loanmstid", reply_date=day_of("messagedate")).distinct()


def with_first_replies(messages: DataFrame, chat_lines: DataFrame) -> DataFrame:
    """Add a reply flag and the timestamp of the first subsequent customer reply to each message."""
    replies = project(chat_lines, "loanmstid", "messagedate")
    joined_df = first_after(
        messages, "createddate", replies, "messagedate", key="loanmstid"
    )
    return with_columns(
        joined_df,
        received_after_send="event IS NOT NULL",
        first_reply_time="event.messagedate",
    ).drop("event")
