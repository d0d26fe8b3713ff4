"""Tests for the report job: request validation, data checks, output files, reruns and the CLI."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from duesight import (
    DataCheckError,
    InvalidRequestError,
    ParquetSources,
    Period,
    Scope,
    generate_report,
)
from duesight.cli import main
from duesight.operators.relational import with_columns
from duesight.plans import report as report_plan
from duesight.plans.extracts import land_extracts
from duesight.plans.layout import report_schema
from duesight.plans.master import account_master
from duesight.plans.monthly import MonthlyReport
from duesight.queries.inputs import DEFAULT_REQUEST, open_scope
from duesight.sources.formats import FORMATS
from duesight.sources.publication import OutputPublisher
from duesight.sources.schemas import CHAT_SENDS
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    make_voice_call,
    june_datetime,
    make_loan,
    sources,
    make_upload,
    values,
)

JUNE_PERIOD = DEFAULT_REQUEST.period


@pytest.fixture(scope="module")
def report(spark, awkward):
    return report_plan.checked_report(open_scope(spark, awkward, DEFAULT_REQUEST))


def test_report_matches_declared_schema(report):
    assert report.schema.simpleString() == report_schema(JUNE_PERIOD).simpleString()
    assert len(report_schema(Period.of("2026-06-15", "2026-06-17"))) == 71


@pytest.mark.parametrize(
    "invariant",
    [
        "chat_read_count <= chat_delivered_count AND chat_delivered_count <= chat_attempts",
        "chat_read_flag <= chat_delivered_flag AND chat_delivered_flag <= chat_sent_flag",
        "total_calls_connected <= total_connected AND total_connected <= total_attempts",
        "(attempted IS NULL) = (total_attempts = 0) AND (best_date IS NULL) = (total_attempts = 0)",
        "(any_connected <=> 1) = (total_connected > 0)",
    ],
)
def test_report_rows_satisfy_invariants(report, invariant):
    assert report.filter(f"({invariant}) IS NOT TRUE").collect() == []


@pytest.mark.parametrize("headings", [False, True])
@pytest.mark.parametrize("file_format", FORMATS)
def test_report_round_trips_in_every_format(
    spark, report, tmp_path, file_format, headings
):
    output = report_plan.write_report(
        report, JUNE_PERIOD, f"{tmp_path}/new/folder", file_format, headings
    )
    assert_same_rows(output.read(spark).collect(), report.collect())


def test_output_files_are_sorted_by_account(report, tmp_path):
    output = report_plan.write_report(report, JUNE_PERIOD, str(tmp_path))
    part_files = sorted(Path(output.path).glob("part-*"))
    accounts = [
        account
        for part_file in part_files
        for account in pq.read_table(part_file)[0].to_pylist()
    ]
    assert accounts == sorted(row.disbursementid for row in report.collect())


def test_rerun_after_interruption_overwrites_output(spark, report, tmp_path):
    publisher = OutputPublisher(spark, str(tmp_path))
    first_output = report_plan.write_report(report, JUNE_PERIOD, str(tmp_path))

    def write_and_interrupt(output_dir: str) -> None:
        report.limit(1).write.parquet(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publisher.replace(write_and_interrupt)
    assert_same_rows(spark.read.parquet(first_output.path).collect(), report.collect())
    filtered_df = report.filter("total_attempts > 0")
    assert (
        report_plan.write_report(filtered_df, JUNE_PERIOD, str(tmp_path)).path
        == first_output.path
    )
    assert_same_rows(
        spark.read.parquet(first_output.path).collect(), filtered_df.collect()
    )
    assert len(publisher.superseded()) == 1


def test_report_is_independent_of_input_order_and_other_banks(spark, report, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["voicebot_history"] += [
        make_voice_call(loan_id, 2, "ptp", bankmstid=7) for loan_id in range(50)
    ]
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    scope = open_scope(spark, write_tables(tmp_path, tables), DEFAULT_REQUEST)
    assert_same_rows(report_plan.build_report(scope).collect(), report.collect())


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.union(df.limit(1)), "repeats 1 value"),
        (lambda df: df.limit(3), "has 3 rows"),
        (
            lambda df: with_columns(df, disbursementid="concat(disbursementid, '?')"),
            "other values",
        ),
    ],
)
def test_invalid_report_is_not_written(
    spark, awkward, report, tmp_path, monkeypatch, damage, complaint
):
    monkeypatch.setattr(report_plan, "build_report", lambda scope: damage(report))
    with pytest.raises(DataCheckError, match=complaint):
        generate_report(
            ParquetSources(spark, awkward),
            JUNE_PERIOD.start,
            JUNE_PERIOD.end,
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_account_master_fails_on_duplicate_loan_key(spark):
    duplicates_df = spark.createDataFrame(
        [(1, "a"), (1, "b")], "loanmstid BIGINT, note STRING"
    )
    master_df = account_master(Scope(sources(spark, 2), DEFAULT_REQUEST), duplicates_df)
    with pytest.raises(
        PySparkException, match="changed the row count.*loanmstid 1 has 2 rows"
    ):
        master_df.collect()


def test_empty_report_is_rejected(spark, awkward, tmp_path):
    with pytest.raises(DataCheckError, match="is empty"):
        generate_report(
            ParquetSources(spark, awkward),
            JUNE_PERIOD.start,
            JUNE_PERIOD.end,
            str(tmp_path),
            bank=99,
        )
    assert list(tmp_path.iterdir()) == []


def test_invalid_requests_are_rejected_before_reading_sources(spark):
    missing_sources = ParquetSources(spark, "/no/such/folder")
    with pytest.raises(InvalidRequestError, match="after the end"):
        generate_report(missing_sources, "2026-06-02", date(2026, 6, 1))
    with pytest.raises(InvalidRequestError, match="format"):
        generate_report(missing_sources, "2026-06-01", "2026-06-02", file_format="xls")


def test_default_report_name_includes_start_and_end_dates():
    assert (
        report_plan.report_name(JUNE_PERIOD)
        == "collections_report_2026-06-01_to_2026-06-30"
    )


def test_rerun_overwrites_extracts(spark, tmp_path):
    for account_count in (3, 2):
        manifest_df = land_extracts(
            Scope(sources(spark, account_count), DEFAULT_REQUEST), str(tmp_path)
        )
    assert dict(values(manifest_df, "extract_name", "row_count"))["loanmst"] == 2
    assert spark.read.parquet(f"{tmp_path}/loanmst/current").count() == 2
    assert spark.read.parquet(f"{tmp_path}/whatsapp_history/current").columns == list(
        CHAT_SENDS.columns
    )
    assert len(list(tmp_path.iterdir())) == 11


def test_refresh_overwrites_only_target_bank_and_month(spark, tmp_path):
    may = june_datetime(5).replace(month=5)
    loans = [make_loan(1, "A1"), make_loan(2, "B1", bankmstid=7)]
    uploads = [
        make_upload("A1"),
        make_upload("A1", inserted_date=may),
        make_upload("B1", bankmstid=7),
    ]

    def make_monthly_report(attempts: int, uploads: list[dict]) -> MonthlyReport:
        calls = [
            make_voice_call(1, 1),
            make_voice_call(1, 2, createddate=may),
            make_voice_call(2, 3, bankmstid=7),
        ]
        logs = [{**row, "calltried": attempts} for row in calls]
        tables = sources(spark, rawfile=uploads, loanmst=loans, voicebot_history=logs)
        return MonthlyReport(tables, str(tmp_path))

    def read_call_totals() -> list[tuple]:
        df = spark.read.parquet(make_monthly_report(0, []).location)
        rows = values(df, "bankmstid", "month_start", "total_calls")
        return [(bank, month.month, attempts) for bank, month, attempts in rows]

    make_monthly_report(1, uploads).backfill()
    make_monthly_report(2, uploads).refresh(53, "2026-06-20")
    assert read_call_totals() == [(7, 6, 1), (53, 5, 1), (53, 6, 2)]
    make_monthly_report(3, []).refresh(53, "2026-06-20")
    assert read_call_totals() == [(7, 6, 1), (53, 5, 1)]
    make_monthly_report(4, uploads).backfill()
    assert read_call_totals() == [(7, 6, 4), (53, 5, 4), (53, 6, 4)]


def test_cli_writes_report_and_prints_path(spark, awkward, tmp_path, capsys):
    request = ["--data", awkward, "--start", "2026-06-15", "--end", "2026-06-17"]
    options = [
        "--output",
        str(tmp_path),
        "--format",
        "csv",
        "--headings",
        "--standard-vocabulary",
    ]
    assert main(["report", *request, *options]) == 0
    part_file = next(Path(capsys.readouterr().out.strip()).glob("part-*.csv"))
    header = part_file.read_text(encoding="utf-8").splitlines()[0]
    assert header.startswith("Account Number,Customer Name,")
    assert header.endswith(
        "15-Jun-26,16-Jun-26,17-Jun-26,Collection >=1 EMI,Resolve POS"
    )


def test_cli_prints_requested_report_page(report, tmp_path, capsys):
    report_plan.write_report(report, JUNE_PERIOD, str(tmp_path))
    assert (
        main(["page", "--report", str(tmp_path), "--page", "2", "--page-size", "3"])
        == 0
    )
    printed_ids = [
        json.loads(line)["disbursementid"]
        for line in capsys.readouterr().out.split("\n")
        if line
    ]
    assert printed_ids == values(report, "disbursementid")[3:6]


def test_cli_prints_errors_to_stderr(spark, capsys):
    assert (
        main(
            [
                "report",
                "--data",
                "/nowhere",
                "--start",
                "2026-06-02",
                "--end",
                "2026-06-01",
            ]
        )
        == 1
    )
    assert "after the end" in capsys.readouterr().err
    assert main(["monthly", "--data", "/nowhere", "--output", "/nowhere/out"]) == 1
    assert "rawfile is not at" in capsys.readouterr().err
