"""Build, validate and write the collections report: one row per account from nine source tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesight.errors import EmptyReportError
from duesight.functions.text import wrap_in_single_quotes
from duesight.functions.values import quote_identifier
from duesight.operators.indicators import CONTACT_TOTALS, with_engagement
from duesight.operators.payments import RESOLUTION
from duesight.operators.relational import with_columns, with_columns_split_codegen
from duesight.operators.timeline import day_heading, outcome_on
from duesight.plans.layout import report_columns, report_schema
from duesight.plans.master import build_account_features
from duesight.plans.scope import Scope
from duesight.plans.staging import StagedScope
from duesight.quality.checks import check_same_keys, key_checksum
from duesight.request import DEFAULT_BANK, Period, Policy, ReportRequest
from duesight.rules.vocabulary import Vocabulary
from duesight.session import checkpoint_with_metrics
from duesight.sources.formats import validate_format, read_files, write_files
from duesight.sources.publication import OutputPublisher
from duesight.sources.tables import Sources

logger = logging.getLogger(__name__)

# Nulls in these feature columns are filled with '' or 0. Other nulls are kept and mean "never".
_EMPTY_IF_NULL = (
    "best_disposition",
    "best_category",
    "best_channel",
    "best_source_text",
    "latest_disposition",
    "latest_category",
    "latest_channel",
    "prior_disposition",
)
_ZERO_IF_NULL = (
    "voice_attempts",
    "voice_connected_count",
    "blast_attempts",
    "blast_connected_count",
    "chat_attempts",
    "chat_delivered_count",
    "chat_read_count",
    "chat_connected_count",
    "last_collected_amount",
)

# Promise dates come only from responses, so these columns are empty unless the policy is response-aware.
_WITHOUT_PROMISE_DATES = {
    "ptp_type": "''",
    "best_ptp_date": "CAST(NULL AS DATE)",
    "chat_ptp_date": "CAST(NULL AS DATE)",
}
_WITH_PROMISE_DATES = {
    "ptp_type": """CASE WHEN best_ptp_date IS NULL THEN ''
                        WHEN contains(lower(best_source_text), 'promise') THEN best_source_text
                        ELSE 'PTP (Promise To Pay)' END""",
}


def build_report(scope: Scope) -> DataFrame:
    """Build the report with its columns in output order, without validating or sorting the rows."""
    output_exprs = {
        "branchcode": wrap_in_single_quotes("branchcode"),
        "dnd": "if(dnd_flag = 1, 'Yes', 'No')",
        **CONTACT_TOTALS,
        **{name: f"coalesce({name}, '')" for name in _EMPTY_IF_NULL},
        **{name: f"coalesce({name}, 0)" for name in _ZERO_IF_NULL},
        **(
            _WITH_PROMISE_DATES
            if scope.policy.response_aware
            else _WITHOUT_PROMISE_DATES
        ),
        **RESOLUTION,
    }
    features_df = build_account_features(scope, details=False)
    accounts_df = with_columns(
        with_engagement(features_df, scope.vocabulary.rules), **output_exprs
    )
    day_exprs = {day_heading(day): outcome_on(day) for day in scope.period.days}
    column_names = (
        quote_identifier(column.name) for column in report_columns(scope.period)
    )
    return with_columns_split_codegen(accounts_df, **day_exprs).selectExpr(
        *column_names
    )


def checked_report(scope: Scope) -> DataFrame:
    """Checkpoint the report and check that it is non-empty and has exactly one row per report account."""
    scope = StagedScope.of(scope)
    report, metrics = checkpoint_with_metrics(
        build_report(scope), **key_checksum("disbursementid")
    )
    check_same_keys(report, "disbursementid", metrics, scope.report_tally, "the report")
    if metrics["rows"] == 0:
        period = f"{scope.period.start} to {scope.period.end}"
        raise EmptyReportError(
            f"the report of bank {scope.request.bank} for {period} is empty"
        )
    return report


def report_name(period: Period) -> str:
    """Return the default output name, used when no output path is given."""
    return f"collections_report_{period.start}_to_{period.end}"


@dataclass(frozen=True)
class WrittenReport:
    """A report written to storage. ``path`` is the directory containing its files."""

    path: str
    period: Period
    file_format: str = "parquet"
    headings: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the report back, applying its schema to restore the column types."""
        schema = report_schema(self.period, self.headings)
        OutputPublisher(spark, self.path.rpartition("/")[0]).recover()
        return read_files(spark, self.path, self.file_format, schema)


def write_report(
    report: DataFrame,
    period: Period,
    output_path: str | None = None,
    file_format: str = "parquet",
    headings: bool = False,
) -> WrittenReport:
    """Write a ``checked_report`` sorted by account, overwriting any existing report at ``output_path``.

    Files are always published in the ``current`` subdirectory. If no path is given, the output is
    named after the period's start and end dates.
    """
    sorted_df = report.orderBy("disbursementid")
    if headings:
        sorted_df = sorted_df.toDF(*report_schema(period, headings).names)
    publisher = OutputPublisher(report.sparkSession, output_path or report_name(period))
    path = publisher.replace(
        lambda directory: write_files(sorted_df, directory, file_format)
    )
    logger.info("wrote the report for %s to %s to %s", period.start, period.end, path)
    return WrittenReport(path, period, file_format, headings)


def generate_report(
    sources: Sources,
    start: date | str,
    end: date | str,
    output_path: str | None = None,
    *,
    bank: int = DEFAULT_BANK,
    policy: Policy | None = None,
    vocabulary: Vocabulary | None = None,
    file_format: str = "parquet",
    headings: bool = False,
) -> WrittenReport:
    """Build, validate and write one bank's report from ``start`` to ``end``, inclusive."""
    validate_format(file_format)
    request = ReportRequest(Period.of(start, end), bank, policy or Policy())
    report = checked_report(Scope(sources, request, vocabulary))
    return write_report(report, request.period, output_path, file_format, headings)
