"""Queries for the outcomes of the cohort's contact attempts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duesight.operators import outcomes, settlements
from duesight.operators.attempts import BLAST, CHAT, VOICE
from duesight.operators.dispositions import SOURCE_PRIORITY, SOURCE_QUEUE_ID
from duesight.operators.relational import summarise
from duesight.plans.deals import get_account_deals
from duesight.plans.scope import Scope
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest
from duesight.rules.standard import standard_vocabulary

_OUTCOME_COLUMNS = ("connected_flag", "disposition", "rank_val", "category")


def _with_response_aware_policy(request: ReportRequest) -> ReportRequest:
    return replace(request, policy=replace(request.policy, response_aware=True))


def voice_dispositions(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each voice attempt with the standard label, rank and category of its free text."""
    return open_scope(spark, data, request).cohort_calls.selectExpr(
        "loanmstid",
        "queue_id AS voicebotqueueid",
        "createddate",
        "source_text",
        *_OUTCOME_COLUMNS,
        "is_ptp_source",
    )


def chat_dispositions(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each sent message with the standard label, rank and category of its outcome text."""
    scope = open_scope(spark, data, request)
    return scope.cohort_events(scope.classified(CHAT)).selectExpr(
        "loanmstid", "queue_id AS whatsappqueueid", "createddate", *_OUTCOME_COLUMNS
    )


def blast_dispositions(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each blast attempt with the standard label, rank and category of its outcome text."""
    scope = open_scope(spark, data, request)
    return scope.cohort_events(scope.classified(BLAST)).selectExpr(
        "loanmstid",
        "queue_id AS blasterqueueid",
        "createddate",
        "source_text",
        *_OUTCOME_COLUMNS,
    )


def attempt_log(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the union of classified attempts from all three channels."""
    scope = open_scope(spark, data, request)
    return scope.cohort_events(scope.attempt_log()).selectExpr(
        "loanmstid",
        "channel",
        f"{SOURCE_QUEUE_ID} AS source_queue_id",
        "createddate",
        "attempt_date",
        "disposition",
        "rank_val",
        "category",
        "connected_flag",
        f"{SOURCE_PRIORITY} AS source_priority",
        "is_ptp_source",
        "source_text",
    )


def response_aware_dispositions(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return voice and chat attempts relabelled from customer responses, with promise dates."""
    scope = open_scope(spark, data, _with_response_aware_policy(request))
    return scope.cohort_events(
        scope.attempt_log([VOICE, CHAT]), scope.attempts(VOICE, CHAT)
    ).selectExpr(
        "loanmstid", "channel", "queue_id", "createddate", *_OUTCOME_COLUMNS, "ptp_date"
    )


def best_disposition(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's best outcome in the period and the attempt that produced it."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(scope.attempt_log(), outcomes.BEST_OUTCOME))


def standard_best_disposition(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's best outcome using the built-in vocabulary, which needs no rule tables."""
    scope = Scope(open_sources(spark, data), request, standard_vocabulary(spark))
    return scope.in_cohort(summarise(scope.attempt_log(), outcomes.BEST_OUTCOME))


def promise_dates(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's best response-aware outcome and its promise-to-pay dates."""
    scope = open_scope(spark, data, _with_response_aware_policy(request))
    loan_outcomes = summarise(
        scope.attempt_log(), outcomes.BEST_OUTCOME, outcomes.PROMISE_DATES
    )
    return scope.in_cohort(loan_outcomes).selectExpr(
        "loanmstid",
        "best_disposition",
        "best_channel",
        "best_ptp_date",
        "chat_ptp_date",
    )


def latest_disposition(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each loan's latest outcome across all channels."""
    scope = open_scope(spark, data, request)
    latest_outcomes = summarise(scope.attempt_log(), outcomes.LATEST_OUTCOME)
    return scope.in_cohort(latest_outcomes.filter("latest_date IS NOT NULL"))


def latest_channel_disposition(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the best outcome per loan and channel on the last day the channel was used."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(summarise(scope.attempt_log(), *outcomes.LAST_DAY_OUTCOMES))


def prior_best_disposition(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each cohort loan's best outcome in the prior period, limited to the allowed campaigns."""
    scope = open_scope(spark, data, request)
    return scope.in_cohort(scope.prior_outcomes)


def disposition_movement(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count the cohort's best-outcome transitions since the prior period, by category."""
    scope = open_scope(spark, data, request)
    best_outcomes = summarise(scope.attempt_log(), outcomes.BEST_OUTCOME)
    return outcomes.count_outcome_transitions(
        scope.cohort, scope.prior_outcomes, best_outcomes
    )


def daily_dispositions(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the outcome of the last voice call per loan and calling day."""
    return open_scope(spark, data, request).daily_outcomes


def _apply_settlement_overrides(scope: Scope) -> DataFrame:
    best_outcomes = summarise(scope.attempt_log(), outcomes.BEST_OUTCOME)
    accounts = scope.cohort.join(get_account_deals(scope), "disbursementid", "left")
    return settlements.override_outcomes(
        accounts.join(best_outcomes, "loanmstid", "left")
    )


def settlement_override(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each cohort account's best outcome, overridden by a settlement deal active at period end.

    Deals are read from the register. If the sources have no register, deals are inferred from what
    customers agreed to and have no ``dealid``.
    """
    return _apply_settlement_overrides(open_scope(spark, data, request)).selectExpr(
        "disbursementid",
        "loanmstid",
        "if(overridden, dealid, NULL) AS dealid",
        "best_disposition AS contact_disposition",
        "final_disposition",
        "final_rank",
        "final_category",
    )


def settlement_states(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each account's override flag and deal status (active, expired, withdrawn or none)."""
    return _apply_settlement_overrides(open_scope(spark, data, request)).select(
        "disbursementid",
        "loanmstid",
        "best_disposition",
        "best_category",
        "deal_date",
        "deal_channel",
        "deal_status",
        "overridden",
        "final_disposition",
        "final_category",
    )
