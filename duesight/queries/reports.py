"""Queries for the collections report and its underlying per-account tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duesight.analytics import changes
from duesight.errors import EmptyReportError
from duesight.functions.values import quote_identifier, literal
from duesight.operators import paging, timeline
from duesight.operators.attempts import CALL_CHANNELS
from duesight.operators.calls import dial_totals
from duesight.operators.chats import CHAT_FUNNEL
from duesight.operators.indicators import CONTACT_TOTALS, with_engagement
from duesight.operators.outcomes import BEST_OUTCOME
from duesight.operators.payments import RESOLUTION
from duesight.operators.relational import (
    Measure,
    enrich_with_measures,
    enrich,
    project,
    union_by_name,
    summarise,
)
from duesight.operators.responses import PROMISE_COUNTS
from duesight.plans import master
from duesight.plans.extracts import land_extracts
from duesight.plans.layout import report_schema
from duesight.plans.monthly import MonthlyReport
from duesight.plans.report import (
    WrittenReport,
    checked_report,
    generate_report,
    report_name,
    write_report,
)
from duesight.plans.scope import Scope
from duesight.plans.staging import StagedScope
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest
from duesight.session import checkpoint, new_work_folder, map_concurrently
from duesight.sources.formats import FORMATS

logger = logging.getLogger(__name__)

MID_MONTH_DAYS = DEFAULT_REQUEST.over("2026-06-15", "2026-06-17")
FIRST_HALF_OF_MONTH = DEFAULT_REQUEST.over("2026-06-01", "2026-06-15")
SCHEDULED_RUNS = (
    DEFAULT_REQUEST,
    DEFAULT_REQUEST.over("2026-07-01", "2026-07-05"),
    DEFAULT_REQUEST.over("2026-08-01", "2026-08-31"),
)


def _work_path(spark: SparkSession, request: ReportRequest) -> str:
    return f"{new_work_folder(spark, 'report')}/{report_name(request.period)}"


def _read_written_report(spark: SparkSession, written: WrittenReport) -> DataFrame:
    renames = {
        timeline.day_heading(day): timeline.day_column(day)
        for day in written.period.days
    }
    return written.read(spark).withColumnsRenamed(renames)


def _publish(
    spark: SparkSession, data: SourceInput, request: ReportRequest, path: str
) -> WrittenReport:
    return generate_report(
        open_sources(spark, data),
        request.period.start,
        request.period.end,
        path,
        bank=request.bank,
        policy=request.policy,
    )


def _run_report(
    spark: SparkSession, data: SourceInput, request: ReportRequest
) -> DataFrame:
    return _read_written_report(
        spark, _publish(spark, data, request, _work_path(spark, request))
    )


def _snapshot_report(report: DataFrame, run_no: int) -> DataFrame:
    *_, last_day_column = filter(timeline.is_day_heading, report.columns)
    return project(
        report,
        f"{run_no} AS run_no",
        "disbursementid",
        "overdueamount",
        "total_attempts",
        "best_disposition",
        "prior_disposition",
        "total_collected",
        column_count=str(len(report.columns)),
        last_day_column=literal(last_day_column),
        last_day_disposition=quote_identifier(last_day_column),
    )


def collections_report(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Build, validate and write the full report, then read back its headline columns."""
    return _run_report(spark, data, request).selectExpr(
        "disbursementid",
        "customername",
        "mobileno",
        "branchcode",
        "loanclassification",
        "dnd",
        "overdueamount",
        "emiamount",
        "total_attempts",
        "total_connected",
        "attempted",
        "any_connected",
        "total_ptp",
        "last_connected_date",
        "last_call_duration",
        "max_call_duration",
        "best_disposition",
        "ptp_type",
        "best_category",
        "best_date",
        "best_ptp_date",
        "best_source_text",
        "latest_disposition",
        "calling_date",
        "voice_attempts",
        "voice_cn_nc",
        "prior_disposition",
        "voice_ptp_date",
        "blast_attempts",
        "blast_latest_dp",
        "chat_attempts",
        "chat_read_count",
        "chat_read_flag",
        "chat_ptp_date",
        "all_messages",
        "last_collected_amount",
        "total_collected",
        timeline.day_column(request.period.start),
        timeline.day_column(request.period.end),
        "collection_ge_emi",
        "resolve_pos",
    )


def collections_report_short_range(
    spark: SparkSession, data: SourceInput, request: ReportRequest = MID_MONTH_DAYS
) -> DataFrame:
    """Run the full report for a short date range and return its channel detail and all day columns."""
    return _run_report(spark, data, request).selectExpr(
        "disbursementid",
        "customerid",
        "branchname",
        "loan_status",
        "overdueamount",
        "totaloutstanding",
        "total_attempts",
        "total_calls",
        "total_calls_connected",
        "voice_connected",
        "blast_connected",
        "chat_connected",
        "last_connected_date",
        "last_connected_channel",
        "best_disposition",
        "best_channel",
        "latest_disposition",
        "latest_category",
        "latest_channel",
        "latest_date",
        "voice_date",
        "voice_connected_count",
        "voice_cn_flag",
        "voice_latest_dp",
        "prior_disposition",
        "blast_date",
        "blast_connected_count",
        "blast_cn_nc",
        "blast_cn_flag",
        "chat_date",
        "chat_delivered_count",
        "chat_connected_count",
        "chat_sent_flag",
        "chat_delivered_flag",
        "chat_latest_dp",
        "all_messages",
        "last_collection_date",
        "total_collected",
        *map(timeline.day_column, request.period.days),
    )


def report_export(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the report in every format and read back selected columns from each output."""
    report = checked_report(open_scope(spark, data, request))

    def write_and_read_back(file_format: str) -> DataFrame:
        written = write_report(
            report, request.period, _work_path(spark, request), file_format
        )
        return _read_written_report(spark, written).selectExpr(
            f"{literal(file_format)} AS file_format",
            "disbursementid",
            "customername",
            "mobileno",
            "branchcode",
            "overdueamount",
            "total_attempts",
            "any_connected",
            "max_call_duration",
            "best_disposition",
            "best_date",
            "best_source_text",
            "all_messages",
            "total_collected",
            timeline.day_column(request.period.end),
        )

    return union_by_name(map_concurrently(spark, write_and_read_back, FORMATS))


def report_publication(
    spark: SparkSession,
    data: SourceInput,
    requests: Sequence[ReportRequest] = SCHEDULED_RUNS,
) -> DataFrame:
    """Publish reports sequentially to one path and return a snapshot of the output after each run.

    An empty report is rejected, so the previous report, if any, stays in place.
    """
    path = new_work_folder(spark, "report")
    snapshots = [
        _snapshot_report(
            spark.createDataFrame([], report_schema(DEFAULT_REQUEST.period)).limit(0), 0
        )
    ]
    published_path = None
    for run_no, request in enumerate(requests, start=1):
        try:
            published_path = _publish(spark, data, request, path).path
        except EmptyReportError as error:
            logger.warning("run %d published nothing: %s", run_no, error)
        if published_path:
            # Materialise the rows now, because the next run overwrites these files.
            snapshots.append(
                checkpoint(_snapshot_report(spark.read.parquet(published_path), run_no))
            )
    return union_by_name(snapshots)


def report_pages(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each report account with its page and row number in the sorted report."""
    display_columns = ["customername", "mobileno", "overdueamount"]
    accounts = open_scope(spark, data, request).report_accounts.select(
        "disbursementid", *display_columns
    )
    pages = paging.add_page_numbers(accounts, "disbursementid")
    return pages.select(
        "disbursementid",
        "row_no",
        "page_no",
        "page_row",
        "page_count",
        *display_columns,
    )


def account_master(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the main columns of the per-account state table from which the report is derived."""
    return master.account_master(open_scope(spark, data, request)).selectExpr(
        "loanmstid",
        "disbursementid",
        "mobileno",
        "loan_status",
        "dnd_flag",
        "overdueamount",
        "voice_date",
        "blast_date",
        "calling_date",
        "chat_date",
        "voice_attempts",
        "blast_attempts",
        "chat_attempts",
        "call_code",
        "blast_code",
        "chat_label",
        "voice_response_status",
        "chat_response_queue_id",
        "last_collected_amount",
        "total_collected",
        "all_messages",
        "conclusion",
        "voice_connected_latest",
        "voice_not_connected_latest",
        "call_promise_time",
        "blast_connected_latest",
        "chat_isdelivered",
        "chat_isread",
        "attempted",
        "any_connected",
        "best_disposition",
        "voice_latest_disposition",
        "chat_latest_disposition",
        "prior_disposition",
        "latest_disposition",
        "last_connected_date",
        "last_connected_channel",
        "voice_ptp_count",
        "chat_ptp_count",
        "last_call_duration",
        "max_call_duration",
    )


def communication_summary(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return each cohort account with its best outcome and its voice, chat and blast activity."""
    return master.build_communication_summary(open_scope(spark, data, request))


def contact_totals(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count each report account's attempts, connections and promises across the three channels."""
    scope = open_scope(spark, data, request)
    features = [
        summarise(
            master.build_contact_log(scope),
            *map(dial_totals, CALL_CHANNELS),
            CHAT_FUNNEL,
        ),
        summarise(scope.period_responses, PROMISE_COUNTS),
    ]
    accounts = enrich(scope.report_accounts, "loanmstid", features)
    return project(accounts, "disbursementid", "loanmstid", **CONTACT_TOTALS)


def engagement_indicators(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the per-channel engagement status displayed for each report account."""
    scope = open_scope(spark, data, request)
    features = master.build_account_features(scope, transcripts=False, details=False)
    return with_engagement(features, scope.vocabulary.rules).selectExpr(
        "disbursementid",
        "loanmstid",
        "voice_cn_nc",
        "voice_cn_flag",
        "voice_latest_dp",
        "voice_ptp_date",
        "blast_cn_nc",
        "blast_cn_flag",
        "blast_latest_dp",
        "chat_sent_flag",
        "chat_delivered_flag",
        "chat_read_flag",
        "chat_latest_dp",
    )


def payment_resolution(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Flag whether each report account's collections in the period cover one instalment."""
    accounts = open_scope(spark, data, request).accounts_with_payments
    return project(
        accounts, "disbursementid", "emiamount", "total_collected", **RESOLUTION
    )


def daily_timeline(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Pivot each report account's voice outcomes into one column per day of the period."""
    scope = StagedScope.of(open_scope(spark, data, request))
    outcomes = scope.daily_outcomes
    accounts = scope.report_accounts.select("loanmstid", "disbursementid")
    accounts = enrich_with_measures(
        accounts, "loanmstid", outcomes, timeline.OUTCOMES_BY_DAY
    )
    day_columns = {
        timeline.day_column(day): timeline.outcome_on(day)
        for day in request.period.days
    }
    return project(accounts, "loanmstid", "disbursementid", **day_columns)


def _build_headline_report(scope: Scope) -> DataFrame:
    """Build only the report columns used to compare runs, avoiding the cost of the full report."""
    attempts_measure = Measure({"total_attempts": "sum(tries)"})
    loan_summary = summarise(scope.attempt_log(), BEST_OUTCOME, attempts_measure)
    return project(
        enrich(scope.accounts_with_payments, "loanmstid", [loan_summary]),
        "disbursementid",
        "loanclassification",
        "total_collected",
        best_disposition="coalesce(best_disposition, '')",
        total_attempts="coalesce(total_attempts, 0)",
    )


def report_changes(
    spark: SparkSession,
    data: SourceInput,
    request: ReportRequest = DEFAULT_REQUEST,
    earlier: ReportRequest = FIRST_HALF_OF_MONTH,
) -> DataFrame:
    """Return the per-account differences between an ``earlier`` report run and the requested one."""
    current_scope = open_scope(spark, data, request)
    earlier_scope = Scope(current_scope.sources, earlier, current_scope.vocabulary)
    return changes.diff_reports(
        _build_headline_report(earlier_scope), _build_headline_report(current_scope)
    )


def source_extract(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the eleven extracts required for a report run and return their manifest."""
    return land_extracts(
        open_scope(spark, data, request), new_work_folder(spark, "extracts")
    )


def all_banks_monthly_report(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Backfill the core metrics for every bank and month into a table and return its rows."""
    report = MonthlyReport(open_sources(spark, data), new_work_folder(spark, "monthly"))
    report.backfill()
    return report.read()
