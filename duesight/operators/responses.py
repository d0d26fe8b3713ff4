"""Filter out untrusted structured responses, and aggregate responses per queue id and per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import first_by, desc_int_key, desc_time_key
from duesight.functions.terms import IS_DENIED, IS_PAID, IS_PROMISE
from duesight.functions.values import flag, literal
from duesight.operators.attempts import CHAT, VOICE, Channel
from duesight.operators.lanes import KeySalting
from duesight.operators.relational import (
    Measure,
    with_columns,
    lookup_join,
    project,
    union_by_name,
    summarise,
)

# Queue ids are only unique within a channel.
QUEUE_KEYS = ("channel_no", "queue_id")

# Flags aggregated over a queue id's valid responses. All are null if it has none.
RESPONSE_FLAGS = Measure(
    rows="status IS NOT NULL",
    aggregates={
        "has_paid": f"max({flag(IS_PAID)})",
        "has_denied": f"max({flag(IS_DENIED)})",
        "has_ptp": f"max({flag(IS_PROMISE)})",
        "promise_time": f"max(if({IS_PROMISE}, promisedatetime, NULL))",
        "latest_response_time": "max(responsedatetime)",
    },
)


def explode_by_queue(responses: DataFrame) -> DataFrame:
    """Unpivot each response into one row per ``channel_no`` and ``queue_id`` that it references."""
    stack_args = ", ".join(
        f"{channel.number}, {channel.queue_column}" for channel in (VOICE, CHAT)
    )
    unpivoted = responses.selectExpr(
        "*", f"stack(2, {stack_args}) AS (channel_no, queue_id)"
    )
    return unpivoted.filter("queue_id IS NOT NULL")


def response_flags(responses: DataFrame) -> DataFrame:
    """Compute ``RESPONSE_FLAGS`` for each voice or chat queue id with valid ``responses``."""
    return summarise(explode_by_queue(responses), RESPONSE_FLAGS, keys=QUEUE_KEYS)


def call_trust_measure(threshold_seconds: float) -> Measure:
    """Build a measure of whether any voice call of a queue id exceeds the threshold. Null durations count as 0."""
    return Measure(
        {"trusted": f"bool_or(coalesce(duration, 0) > {literal(threshold_seconds)})"}
    )


def queue_facts(
    responses: DataFrame, calls: DataFrame, threshold_seconds: float
) -> DataFrame:
    """Compute ``RESPONSE_FLAGS`` and ``trusted`` (null if there are no calls) per voice queue id with responses."""
    df = union_by_name(
        [
            with_columns(responses, queue_id=VOICE.queue_column),
            calls.select("queue_id", "duration"),
        ]
    )
    trust_measure = call_trust_measure(threshold_seconds).only("status IS NULL")
    facts = summarise(
        df.filter("queue_id IS NOT NULL"),
        RESPONSE_FLAGS,
        trust_measure,
        keys=["queue_id"],
    )
    return facts.filter("has_paid IS NOT NULL")


def union_calls_and_responses(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Union voice ``calls`` with one ``is_answer`` marker row per response, dropping null queue ids."""
    response_markers = project(
        responses, "responsedatetime", queue_id=VOICE.queue_column, is_answer="true"
    )
    return union_by_name([calls, response_markers]).filter("queue_id IS NOT NULL")


def filter_calls_with_responses(df: DataFrame, salting: KeySalting) -> DataFrame:
    """Filter the output of ``union_calls_and_responses`` to calls whose queue id has a response or is a hot key."""
    flagged = with_columns(
        salting.assign(df),
        answered="bool_or(is_answer) OVER (PARTITION BY queue_id, lane)",
    )
    calls = flagged.filter(f"is_answer IS NULL AND (answered OR {salting.is_hot})")
    return calls.drop("responsedatetime", "is_answer", "answered", "lane")


def filter_by_channel(queues: DataFrame, channel: Channel) -> DataFrame:
    """Filter a table with one row per queue id to ``channel``, and drop ``channel_no``."""
    return queues.filter(channel.rows).drop("channel_no")


def get_trusted_call_flags(queues: DataFrame) -> DataFrame:
    """Return the response flags of the trusted voice queue ids in ``queue_facts``."""
    return queues.filter("trusted").select(
        "queue_id", "has_paid", "has_denied", "has_ptp", "promise_time"
    )


def with_response_flags(attempts: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join response flags to attempts on queue id, and add a boolean ``responded`` column."""
    return with_columns(
        lookup_join(attempts, flags, ["queue_id"]), responded="has_paid IS NOT NULL"
    )


def drop_short_call_responses(
    responses: DataFrame, queues: DataFrame, salting: KeySalting | None = None
) -> DataFrame:
    """Drop responses whose queue id is untrusted in ``queue_facts``. Responses with no matching call are kept.

    If ``salting`` is given for the queue ids, the join can reuse the existing partitioning of ``queues``.
    """
    untrusted_ids = queues.filter("NOT trusted").select("queue_id")
    df = with_columns(responses, queue_id=VOICE.queue_column)
    filtered = (
        salting.outside(df, untrusted_ids)
        if salting
        else lookup_join(df, untrusted_ids, ["queue_id"], "left_anti")
    )
    return filtered.drop("queue_id")


PROMISE_COUNTS = Measure(
    rows=IS_PROMISE,
    aggregates={
        "voice_ptp_count": f"sum({flag('voicebotqueueid IS NOT NULL')})",
        "chat_ptp_count": f"sum({flag('whatsappqueueid IS NOT NULL')})",
    },
)


def _latest_response(where: str | None = None) -> str:
    return first_by(
        [
            desc_time_key("responsedatetime"),
            desc_int_key("voicebotqueueid"),
            desc_int_key("whatsappqueueid"),
        ],
        [
            "status",
            "promisedatetime",
            "responsedatetime",
            "voicebotqueueid",
            "whatsappqueueid",
        ],
        where,
    )


LATEST_RESPONSES = Measure(
    aggregates={
        "last_response": _latest_response(),
        "voice_response": _latest_response("voicebotqueueid IS NOT NULL"),
        "chat_response": _latest_response("whatsappqueueid IS NOT NULL"),
    },
    outputs={
        "last_response_time": "last_response.responsedatetime",
        "last_response_status": "last_response.status",
        "last_response_promise": "last_response.promisedatetime",
        "last_response_voice_queue_id": "last_response.voicebotqueueid",
        "last_response_chat_queue_id": "last_response.whatsappqueueid",
        "voice_response_time": "voice_response.responsedatetime",
        "voice_response_status": "voice_response.status",
        "voice_response_promise": "voice_response.promisedatetime",
        "voice_response_queue_id": "voice_response.voicebotqueueid",
        "chat_response_time": "chat_response.responsedatetime",
        "chat_response_status": "chat_response.status",
        "chat_response_promise": "chat_response.promisedatetime",
        "chat_response_queue_id": "chat_response.whatsappqueueid",
    },
)
