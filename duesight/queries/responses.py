"""Queries for the structured responses to the cohort's calls and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.operators.attempts import CHAT, VOICE
from duesight.operators.relational import summarise
from duesight.operators.responses import LATEST_RESPONSES, PROMISE_COUNTS
from duesight.queries.inputs import DEFAULT_REQUEST, SourceInput, open_scope
from duesight.request import ReportRequest


def voice_response_flags(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return response flags per voice queue id, for calls above the trusted duration threshold."""
    flags = open_scope(spark, data, request).voice_flags
    return flags.withColumnRenamed("queue_id", VOICE.queue_column)


def chat_response_flags(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return response flags and the latest response time per sent message."""
    scope = open_scope(spark, data, request)
    sent_queue_ids = (
        scope.cohort_events(scope.attempts(CHAT)).select("queue_id").distinct()
    )
    flags = scope.chat_flags.join(sent_queue_ids, "queue_id", "left_semi")
    return flags.withColumnRenamed("queue_id", CHAT.queue_column)


def period_responses(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the period's responses, excluding those to calls too short to be trusted."""
    scope = open_scope(spark, data, request)
    return scope.cohort_events(scope.period_responses, scope.dated_responses).drop(
        "bankmstid"
    )


def promise_counts(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count each loan's voice and chat promises to pay in the period."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(scope.period_responses, PROMISE_COUNTS))


def latest_responses(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's latest response overall, by voice and by chat."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(scope.period_responses, LATEST_RESPONSES))
