"""Queries about accounts, their uploads and their branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.analytics import branches, households, uploads
from duesight.operators import accounts
from duesight.operators.attempts import CHANNELS
from duesight.operators.connections import CONNECTION_FLAGS
from duesight.operators.relational import summarise
from duesight.operators.timeline import build_activity_calendar
from duesight.plans.master import build_contact_log
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest
from duesight.sources.schemas import ARCHIVED_UPLOADS, LIVE_UPLOADS, LOANS, PAYMENTS


def _read_all_uploads(spark: SparkSession, data: SourceInput) -> DataFrame:
    sources = open_sources(spark, data)
    return accounts.union_uploads(
        sources.read(LIVE_UPLOADS), sources.read(ARCHIVED_UPLOADS)
    )


def base_accounts(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return one current row per allocated account, from live and archived uploads and the loan master."""
    return open_scope(spark, data, request).base_accounts


def allocated_loans(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return all loan records of the allocated accounts, including those not selected for the cohort."""
    scope = open_scope(spark, data, request)
    return accounts.get_allocated_loans(scope.rows(LOANS), scope.rows(LIVE_UPLOADS))


def excluded_accounts(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the uploaded accounts excluded from the report, with the exclusion reason."""
    return accounts.get_excluded_accounts(
        open_scope(spark, data, request).reconciled_accounts
    )


def account_key_backfill(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each attempt with its account number, or the reason it cannot be matched to the cohort."""
    scope = open_scope(spark, data, request)
    attempts_df = scope.attempts(*CHANNELS).select(
        "channel", "loanmstid", "queue_id", "createddate"
    )
    return accounts.link_to_accounts(
        attempts_df, scope.sources.read(LOANS), scope.cohort
    )


def account_day_grid(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return activity and cumulative collections per cohort loan for every day of the period."""
    scope = open_scope(spark, data, request)
    attempts_df = scope.attempts(*CHANNELS)
    payments_df = scope.rows(PAYMENTS)
    return build_activity_calendar(
        scope.cohort, attempts_df, scope.customer_lines, payments_df, scope.period
    )


def branch_scorecard(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return coverage, reach and collections per branch and overdue pool, with subtotals."""
    scope = open_scope(spark, data, request)
    connections_df = summarise(build_contact_log(scope), CONNECTION_FLAGS)
    return branches.branch_scorecard(scope.accounts_with_payments, connections_df)


def branch_worklist(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each branch's 20 largest overdue accounts with no successful contact and no payment."""
    scope = open_scope(spark, data, request)
    attempts_df = scope.attempts(*CHANNELS)
    return branches.build_branch_worklist(
        scope.base_accounts, attempts_df, scope.rows(PAYMENTS)
    )


def allocation_history(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return the history of each account's pool, branch and phone, with validity periods (SCD Type 2)."""
    return uploads.build_account_versions(_read_all_uploads(spark, data))


def live_backup_reconciliation(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Reconcile the live and archived uploads for each snapshot."""
    return uploads.reconcile_uploads(_read_all_uploads(spark, data))


def pool_roll_rates(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Compute month-over-month account roll rates between overdue pools."""
    return uploads.compute_pool_roll_rates(_read_all_uploads(spark, data))


def borrower_groups(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Group accounts into households, linked directly or transitively by customer number or phone."""
    return households.borrower_groups(_read_all_uploads(spark, data))
