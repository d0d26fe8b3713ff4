"""Queries for payments and collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesight.analytics import balances, collections
from duesight.operators.accounts import union_uploads
from duesight.operators.attempts import read_attempts
from duesight.plans.ledger import PaymentLedger
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest, as_date
from duesight.session import new_work_folder
from duesight.sources.schemas import ARCHIVED_UPLOADS, LIVE_UPLOADS, PAYMENTS, RESPONSES

LAST_OBSERVED_DAY = date(2026, 7, 5)


def account_payments(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each account's latest payment and the total collected in the period."""
    return open_scope(spark, data, request).account_payments


def cumulative_collections(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Return each bank's month-to-date collection curve, with the number of paying loans."""
    return collections.compute_collection_curves(
        open_sources(spark, data).read(PAYMENTS)
    )


def promise_fulfilment(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Check each promise to pay against the payments received by its due date."""
    sources = open_sources(spark, data)
    return collections.compute_promise_fulfilment(
        sources.read(RESPONSES), sources.read(PAYMENTS)
    )


def payment_attribution(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Attribute each payment to the last preceding contact that reached the customer."""
    sources = open_sources(spark, data)
    return collections.attribute_payments(
        sources.read(PAYMENTS), read_attempts(sources)
    )


def balance_reconciliation(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Reconcile account balance changes between uploads against the payments booked in between."""
    read_table = open_sources(spark, data).read
    uploads = union_uploads(read_table(LIVE_UPLOADS), read_table(ARCHIVED_UPLOADS))
    return balances.reconcile_balances(uploads, read_table(PAYMENTS))


def recovery_curves(
    spark: SparkSession, data: SourceInput, as_of: date | str = LAST_OBSERVED_DAY
) -> DataFrame:
    """Return time-to-first-payment curves per bank and overdue pool."""
    read_table = open_sources(spark, data).read
    uploads = union_uploads(read_table(LIVE_UPLOADS), read_table(ARCHIVED_UPLOADS))
    return balances.recovery_curves(uploads, read_table(PAYMENTS), as_date(as_of))


def net_payment_ledger(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Match reversals to their original payments, write the ledger and return each payment's state."""
    ledger = PaymentLedger(open_sources(spark, data), new_work_folder(spark, "ledger"))
    ledger.publish()
    return ledger.read()
