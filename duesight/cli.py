"""Command-line interface: ``python -m duesight <command> --help``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from duesight.errors import DuesightError, InvalidRequestError
from duesight.operators.paging import DEFAULT_PAGE_SIZE, get_page
from duesight.plans.dialler import DiallingList
from duesight.plans.extracts import ExtractSources, land_extracts
from duesight.plans.ledger import PaymentLedger
from duesight.plans.link_audit import LinkAudit
from duesight.plans.monthly import MonthlyReport
from duesight.plans.report import generate_report
from duesight.plans.scope import Scope
from duesight.request import DEFAULT_BANK, Period, Policy, ReportRequest
from duesight.rules.standard import standard_vocabulary
from duesight.session import build_session
from duesight.sources.database import SETTINGS_PREFIX, DatabaseSources
from duesight.sources.formats import FORMATS
from duesight.sources.publication import OutputPublisher
from duesight.sources.tables import CatalogSources, ParquetSources, Sources


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder with one <table>.parquet per source"
    )
    source_group.add_argument(
        "--namespace", help="a catalog namespace that holds the source tables"
    )
    source_group.add_argument(
        "--jdbc", action="store_true", help=f"the database of {SETTINGS_PREFIX}url"
    )
    source_group.add_argument(
        "--extracts", help="a folder that the extract command wrote"
    )
    source.add_argument(
        "--day-partition", help="the column by which tables are partitioned by day"
    )

    request = argparse.ArgumentParser(add_help=False, parents=[source])
    request.add_argument("--start", required=True, help="the first day, as YYYY-MM-DD")
    request.add_argument("--end", required=True, help="the last day, included")
    request.add_argument("--bank", type=int, default=DEFAULT_BANK)
    for flag, help_text in {
        "--standard-vocabulary": "classify by the built-in rules instead of the source's tables",
        "--response-aware": "let responses relabel attempts and supply promise dates",
        "--infer-replies": "count a message as answered if the customer wrote after it",
    }.items():
        request.add_argument(flag, action="store_true", help=help_text)

    parser = argparse.ArgumentParser(
        prog="duesight", description="Collections reporting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    report = commands.add_parser(
        "report", parents=[request], help="write the report, print its path"
    )
    report.add_argument(
        "--output", help="where to write; by default named after both dates"
    )
    report.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    report.add_argument(
        "--headings", action="store_true", help="use the business headings"
    )
    report.set_defaults(run=_write_report)

    page = commands.add_parser(
        "page", help="print one page of a written Parquet report"
    )
    page.add_argument(
        "--report", required=True, help="the --output of the report command"
    )
    page.add_argument("--page", type=int, default=1)
    page.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    page.set_defaults(run=_print_page)

    extract = commands.add_parser(
        "extract", parents=[request], help="land the extracts of one run"
    )
    extract.add_argument("--output", required=True)
    extract.set_defaults(run=_land_extracts)

    monthly = commands.add_parser(
        "monthly", parents=[source], help="maintain the monthly table"
    )
    monthly.add_argument("--output", required=True)
    monthly.add_argument(
        "--bank", type=int, help="with --month: refresh only this bank and month"
    )
    monthly.add_argument("--month", help="any day of the month, as YYYY-MM-DD")
    monthly.set_defaults(run=_maintain_monthly)

    dial = commands.add_parser(
        "dial", parents=[request], help="write the dialling list of the next day"
    )
    dial.add_argument("--output", required=True)
    dial.set_defaults(run=_write_dialling_list)

    audit = commands.add_parser(
        "audit", parents=[source], help="quarantine wrongly linked rows"
    )
    audit.add_argument("--output", required=True)
    audit.set_defaults(run=_audit_links)

    ledger = commands.add_parser(
        "ledger", parents=[source], help="write the payments that stand"
    )
    ledger.add_argument("--output", required=True)
    ledger.set_defaults(run=_write_ledger)

    recover = commands.add_parser(
        "recover", help="finish a publication that was stopped, print its path"
    )
    recover.add_argument(
        "--output", required=True, help="the --output of the command that was stopped"
    )
    recover.set_defaults(run=_recover)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_sources(options: argparse.Namespace) -> Sources:
    spark = _get_or_create_session()
    if options.jdbc:
        return DatabaseSources(spark)
    if options.extracts:
        return ExtractSources(spark, options.extracts)
    if options.namespace:
        return CatalogSources(
            spark, options.namespace, day_partition=options.day_partition
        )
    return ParquetSources(
        spark, options.data, drifted=True, day_partition=options.day_partition
    )


def _build_scope(options: argparse.Namespace) -> Scope:
    policy = Policy(
        response_aware=options.response_aware, infer_replies=options.infer_replies
    )
    request = ReportRequest(Period.of(options.start, options.end), options.bank, policy)
    sources = _build_sources(options)
    vocabulary = (
        standard_vocabulary(sources.spark) if options.standard_vocabulary else None
    )
    return Scope(sources, request, vocabulary)


def _write_report(options: argparse.Namespace) -> None:
    scope = _build_scope(options)
    report = generate_report(
        scope.sources,
        options.start,
        options.end,
        options.output,
        bank=options.bank,
        policy=scope.policy,
        vocabulary=scope.vocabulary,
        file_format=options.format,
        headings=options.headings,
    )
    print(report.path)


def _print_page(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    report = spark.read.parquet(OutputPublisher(spark, options.report).current())
    page = get_page(report, report.columns[0], options.page, options.page_size)
    for row in page.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect():
        print(row[0])


def _land_extracts(options: argparse.Namespace) -> None:
    land_extracts(_build_scope(options), options.output).orderBy("extract_name").show(
        truncate=False
    )


def _maintain_monthly(options: argparse.Namespace) -> None:
    if (options.bank is None) != (options.month is None):
        raise InvalidRequestError("give both --bank and --month, or neither")
    report = MonthlyReport(_build_sources(options), options.output)
    if options.month is None:
        report.backfill()
    else:
        report.refresh(options.bank, options.month)
    print(report.location)


def _write_dialling_list(options: argparse.Namespace) -> None:
    print(DiallingList(_build_scope(options), options.output).publish())


def _audit_links(options: argparse.Namespace) -> None:
    print(LinkAudit(_build_sources(options), options.output).run())


def _write_ledger(options: argparse.Namespace) -> None:
    print(PaymentLedger(_build_sources(options), options.output).publish())


def _recover(options: argparse.Namespace) -> None:
    print(OutputPublisher(_get_or_create_session(), options.output).current())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except DuesightError as error:
        print(f"duesight: {error}", file=sys.stderr)
        return 1
    return 0
