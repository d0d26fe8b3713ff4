"""Queries that train models on the logs of all banks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesight.models import connection, promise_text, propensity, segments, suggestions
from duesight.operators.attempts import VOICE, read_attempts
from duesight.operators.dispositions import read_classified
from duesight.queries.inputs import SourceInput, open_sources
from duesight.rules.vocabulary import Vocabulary
from duesight.sources.schemas import LOANS, PAYMENTS, RESPONSES

# Default training cutoff: models are trained on data before this date.
DEFAULT_TODAY = date(2026, 6, 16)


def payment_propensity(
    spark: SparkSession, data: SourceInput, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each loan's probability of payment within 15 days, with the actual outcome."""
    sources = open_sources(spark, data)
    loans, responses, payments = map(sources.read, (LOANS, RESPONSES, PAYMENTS))
    return propensity.payment_propensity(
        loans, read_attempts(sources), responses, payments, today
    )


def call_connect_model(
    spark: SparkSession, data: SourceInput, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each holdout voice call's connection probability, with the actual outcome."""
    return connection.score_call_connections(
        read_attempts(open_sources(spark, data), [VOICE]), today
    )


def promise_text_model(
    spark: SparkSession, data: SourceInput, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each holdout call summary's promise-to-pay probability, with the actual outcome."""
    sources = open_sources(spark, data)
    calls = read_attempts(sources, [VOICE])
    return promise_text.score_call_summaries(calls, sources.read(RESPONSES), today)


def loan_segments(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Assign each attempted loan to one of five segments, used to choose a collection strategy."""
    sources = open_sources(spark, data)
    responses = sources.read(RESPONSES)
    payments = sources.read(PAYMENTS)
    return segments.segment_loans(
        segments.build_loan_profiles(read_attempts(sources), responses, payments)
    )


def unranked_text_suggestions(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Suggest a ranked label for each outcome text that the vocabulary does not recognise."""
    sources = open_sources(spark, data)
    return suggestions.suggest_labels(read_classified(sources, Vocabulary(sources)))
