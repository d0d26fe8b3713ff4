"""Queries about each cohort loan's state on the voice, chat and blast channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.operators import calls, chats
from duesight.operators.attempts import BLAST, CALL_CHANNELS, CHAT, VOICE
from duesight.operators.connections import CONNECTION_FLAGS, LAST_CONNECTION
from duesight.operators.dispositions import match_rules
from duesight.operators.outcomes import channel_activity_measure
from duesight.operators.relational import lookup_join, summarise
from duesight.plans.master import activity_log, build_contact_log
from duesight.queries.inputs import DEFAULT_REQUEST, SourceInput, open_scope
from duesight.request import ReportRequest


def channel_summaries(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the last date, row count, connection count and latest label per loan and channel."""
    scope = open_scope(spark, data, request)
    keys = ["loanmstid", "channel"]
    return scope.in_cohort(
        summarise(activity_log(scope), channel_activity_measure(), keys=keys)
    )


def latest_call(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's dial totals and latest voice call, with response flags and promised time."""
    scope = open_scope(spark, data, request)

    def build_latest_calls() -> DataFrame:
        log_df = scope.attempts(VOICE)
        coded_df = calls.with_call_codes(
            calls.get_latest_call_candidates(log_df), scope.vocabulary.rules
        )
        latest_df = summarise(coded_df, calls.LATEST_CALL, calls.LATEST_CALL_CODES)
        totals_df = summarise(log_df, calls.dial_totals(VOICE))
        # Both sides are already partitioned by loan, so the sort-merge join needs no shuffle.
        return scope.in_cohort(totals_df.join(latest_df.hint("merge"), "loanmstid"))

    df, flags_df, _ = scope.together(
        build_latest_calls, lambda: scope.voice_flags, lambda: scope.vocabulary.rules
    )
    flags_df = flags_df.withColumnRenamed("queue_id", "voice_queue_id")
    return calls.with_call_responses(lookup_join(df, flags_df, ["voice_queue_id"]))


def latest_connected_call(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the summary and recording of each loan's latest connected voice call."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(
        summarise(scope.attempts(VOICE), calls.LATEST_CONNECTED_CALL)
    )


def latest_blast(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's blast dial totals and the state of its latest blast call."""
    scope = open_scope(spark, data, request)
    rules = scope.vocabulary.rules
    brief_call_seconds = scope.policy.brief_call_seconds
    coded_df = calls.with_blast_codes(scope.attempts(BLAST), rules, brief_call_seconds)
    return scope.in_cohort(
        summarise(coded_df, calls.dial_totals(BLAST), calls.LATEST_BLAST)
    )


def connected_call_durations(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the durations of each loan's latest and longest connected voice and blast calls."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(
        summarise(scope.attempts(*CALL_CHANNELS), calls.CALL_DURATIONS)
    )


def connection_flags(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return overall and per-channel connection flags for each loan with a contact attempt."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(build_contact_log(scope), CONNECTION_FLAGS))


def last_connection(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the date and channel of each loan's latest successful contact."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(build_contact_log(scope), LAST_CONNECTION))


def representative_chat(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the sent message that best represents each loan's chat state, labelled using responses."""
    scope = open_scope(spark, data, request)

    def select_top_messages() -> DataFrame:
        return chats.get_top_priority_messages(
            scope.with_chat_flags(scope.attempts(CHAT))
        )

    top_messages_df, _ = scope.classifying(
        select_top_messages, lambda: scope.chat_flags
    )
    matched_df = match_rules(top_messages_df, CHAT, scope.vocabulary.rules)
    labelled_df = chats.with_chat_labels(matched_df, scope.vocabulary.labels)
    return scope.in_cohort(
        summarise(
            labelled_df, chats.REPRESENTATIVE_CHAT, chats.REPRESENTATIVE_CHAT_LABEL
        )
    )


def chat_funnel(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count sent, delivered and read messages per loan. A message with a response counts as read."""
    scope = open_scope(spark, data, request)
    messages_df = scope.with_chat_flags(scope.attempts(CHAT))
    return scope.in_cohort(summarise(messages_df, chats.CHAT_FUNNEL))


def chat_transcript(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Concatenate each loan's customer messages into one chronological transcript."""
    return open_scope(spark, data, request).transcripts


def daily_chat_transcripts(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return one transcript per loan and day, for chats too long to store in a single value."""
    scope = open_scope(spark, data, request)
    return chats.build_daily_transcripts(scope.cohort_events(scope.customer_lines))


def chat_reply_days(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the days on which each loan's customer sent a chat message."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(chats.get_reply_days(scope.customer_lines))


def replied_after_send(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return whether and when the customer replied after each sent message."""
    scope = open_scope(spark, data, request)
    sent_df = scope.attempts(CHAT).selectExpr(
        "loanmstid", "queue_id AS whatsappqueueid", "createddate"
    )
    return scope.cohort_events(
        chats.with_first_replies(sent_df, scope.customer_lines), sent_df
    )
