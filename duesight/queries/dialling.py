"""Queries for contact patterns across all banks and dates, and for the next dialling list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.analytics import contact_load, contacts, estimates, line_load, transitions
from duesight.operators.attempts import CALL_CHANNELS, VOICE, read_attempts
from duesight.operators.relational import union_by_name
from duesight.plans.dialler import DiallingList
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest
from duesight.session import new_work_folder
from duesight.sources.schemas import LOANS, RESPONSES


def campaign_performance(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return volume, reach and promises to pay for each voice and chat campaign."""
    sources = open_sources(spark, data)
    attempts = read_attempts(sources, contacts.CAMPAIGN_CHANNELS)
    return contacts.compute_campaign_performance(attempts, sources.read(RESPONSES))


def channel_overlap(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Group loans by the combination of channels that attempted and reached them."""
    return contacts.compute_channel_overlap(read_attempts(open_sources(spark, data)))


def dnd_contacts(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Count contact attempts to accounts flagged as do-not-disturb."""
    sources = open_sources(spark, data)
    return contacts.count_dnd_contacts(read_attempts(sources), sources.read(LOANS))


def rolling_contact_load(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return each loan's contact load over rolling day and week windows ending at each attempt."""
    return contact_load.rolling_contact_load(read_attempts(open_sources(spark, data)))


def dialler_line_load(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return peak concurrent calls per bank, channel and hour, for dialler capacity planning."""
    return line_load.compute_hourly_line_load(
        read_attempts(open_sources(spark, data), CALL_CHANNELS)
    )


def unreached_streaks(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Find streaks of consecutive calling days on which a loan was not reached."""
    return contacts.find_unreached_streaks(
        read_attempts(open_sources(spark, data), CALL_CHANNELS)
    )


def outcome_promise_chance(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return, per cohort voice outcome, the probability that further calls lead to a promise to pay."""
    scope = open_scope(spark, data, request)
    return transitions.compute_promise_probabilities(
        scope.classified(VOICE), scope.cohort
    )


def approx_reach(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return approximate distinct counts of loans attempted and reached per bank, day and month."""
    return estimates.estimate_reach(read_attempts(open_sources(spark, data)))


def approx_duration_quantiles(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return the approximate median and upper quantiles of connected call duration."""
    return estimates.estimate_duration_quantiles(
        read_attempts(open_sources(spark, data), CALL_CHANNELS)
    )


def approx_overdialled_loans(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Find loans that receive a disproportionate share of a channel's attempts."""
    return estimates.find_overdialled_loans(read_attempts(open_sources(spark, data)))


def dialling_list(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the dialler feed for the day after the period and return the decision for each account."""
    dial_list = DiallingList(
        open_scope(spark, data, request), new_work_folder(spark, "dialling")
    )
    dial_list.publish()
    return union_by_name([dial_list.calls(), dial_list.held_back()])
