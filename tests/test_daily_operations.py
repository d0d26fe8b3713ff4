"""Tests for deals, dialling, audits, balances and publication, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duesight.cli import main
from duesight.errors import DataCheckError
from duesight.plans import link_audit
from duesight.plans.dialler import DiallingList
from duesight.plans.scope import Scope
from duesight.queries import dialling, outcomes, payments, quality, reports
from duesight.queries.inputs import DEFAULT_REQUEST
from duesight.sources.schemas import PAYMENTS
from tests.rows import (
    make_voice_call,
    make_deal,
    june_datetime,
    make_loan,
    make_chat_send,
    make_payment,
    make_response,
    sources,
    make_upload,
    values,
)

JULY_1 = datetime(2026, 7, 1)


def test_registered_deal_is_active_from_first_to_last_day_inclusive(spark):
    deals = [
        make_deal(
            1,
            1,
            agreeddate=june_datetime(30, 23),
            validuntildate=june_datetime(30, 0),
            withdrawndate=JULY_1,
        ),
        make_deal(2, 2, validuntildate=june_datetime(29, 23)),
        make_deal(3, 3, withdrawndate=june_datetime(30, 23)),
        make_deal(4, 4, agreeddate=JULY_1),
        make_deal(4, 5, bankmstid=7),
        make_deal(5, 6, agreeddate=june_datetime(20), withdrawndate=june_datetime(21)),
        make_deal(0, 7),
    ]
    loans = [
        make_loan(0, "A5"),
        *(make_loan(loan_id, f"A{loan_id}") for loan_id in range(1, 6)),
    ]
    result_df = outcomes.settlement_states(
        spark, sources(spark, 5, loanmst=loans, settlement_deals=deals)
    )
    assert values(
        result_df, "disbursementid", "deal_status", "deal_date", "final_disposition"
    ) == [
        ("A1", "active", date(2026, 6, 30), "Settlement"),
        ("A2", "expired", date(2026, 6, 10), None),
        ("A3", "withdrawn", date(2026, 6, 10), None),
        ("A4", "none", None, None),
        ("A5", "active", date(2026, 6, 10), "Settlement"),
    ]


def test_dialling_list_applies_first_suppression_reason_and_deduplicates_phones(spark):
    phones = ["0", "0", " nan ", "91", "91", "91", "91", "\t91", "92"]
    amounts = [9, 9, 9, 9, 9, 9, 5, 5, 6]
    tables = sources(
        spark,
        rawfile=[
            make_upload(f"A{loan_id}", mobileno=phone, overdueamount=Decimal(amount))
            for loan_id, (phone, amount) in enumerate(zip(phones, amounts), start=1)
        ],
        loanmst=[
            make_loan(n, f"A{n}", dnd=n == 1, isactive=n > 2) for n in range(1, 10)
        ],
        payments=[
            make_payment(3, "A3", "9"),
            make_payment(4, "A4", "9"),
            make_payment(9, "A9", "5.99"),
        ],
        settlement_deals=[
            make_deal(4, 1),
            make_deal(5, 2),
            make_deal(9, 3, withdrawndate=june_datetime(11)),
        ],
        responses=[
            make_response(5, "Pending", whatsappqueueid=1, promisedatetime=JULY_1),
            make_response(6, "Pending", whatsappqueueid=2, promisedatetime=JULY_1),
            make_response(
                7, "Pending", whatsappqueueid=3, promisedatetime=june_datetime(30, 23)
            ),
        ],
    )
    assert values(
        dialling.dialling_list(spark, tables), "loanmstid", "decision", "queue_no"
    ) == [
        (1, "dnd", None),
        (2, "inactive", None),
        (3, "no_phone", None),
        (4, "cleared", None),
        (5, "deal", None),
        (6, "promised", None),
        (7, "call", 2),
        (8, "shared_phone", None),
        (9, "call", 1),
    ]


def test_feed_is_written_in_queue_order_and_rerun_overwrites_only_its_day_partition(
    spark, tmp_path
):
    def publish(num_accounts: int, end_date: str) -> DiallingList:
        loan_ids = range(1, num_accounts + 1)
        uploads = [
            make_upload(f"A{n}", mobileno=f"9{n}", overdueamount=Decimal(n - 1))
            for n in loan_ids
        ]
        tables = sources(spark, num_accounts, rawfile=uploads, settlement_deals=[])
        dialling_list = DiallingList(
            Scope(tables, DEFAULT_REQUEST.over("2026-06-01", end_date)), tmp_path
        )
        dialling_list.publish()
        return dialling_list

    previous_day_run = publish(20, "2026-06-29")
    publish(20, "2026-06-30")
    rerun = publish(2, "2026-06-30")
    files = sorted(Path(previous_day_run.location).glob("list=calls/part-*"))
    assert [
        n for file in files for n in pq.read_table(file)["loanmstid"].to_pylist()
    ] == [*range(20, 1, -1)]
    assert values(rerun.calls(), "loanmstid", "queue_no") == [(2, 1)]
    assert values(rerun.held_back(), "loanmstid", "decision") == [(1, "cleared")]


def test_link_audit_reports_first_fault_and_proposes_loan_only_if_unambiguous(spark):
    tables = sources(
        spark,
        loanmst=[make_loan(1, "A1"), make_loan(2, "A2"), make_loan(3, "A2")],
        voicebot_history=[
            make_voice_call(1, 10),
            make_voice_call(1, 11),
            make_voice_call(2, 11),
            make_voice_call(3, 11),
            make_voice_call(None, 12),
        ],
        whatsapp_history=[make_chat_send(2, 10)],
        responses=[
            make_response(2, "sound", voicebotqueueid=11),
            make_response(None, "a", voicebotqueueid=10),
            make_response(1, "b", voicebotqueueid=10, bankmstid=None),
            make_response(1, "c"),
            make_response(1, "d", voicebotqueueid=10, whatsappqueueid=11),
            make_response(1, "e", voicebotqueueid=10, whatsappqueueid=10),
            make_response(1, "f", voicebotqueueid=12),
        ],
        payments=[
            make_payment(1, "A1", "1"),
            make_payment(1, "A2", "2"),
            *[make_payment(9, "A1", "3")] * 2,
        ],
    )
    result_df = quality.source_link_audit(spark, tables)
    assert values(
        result_df, "status", "collectedamt", "fault", "proposed_loanmstid"
    ) == [
        (None, 2, "other_account", None),
        (None, 3, "no_loan", 1),
        (None, 3, "no_loan", 1),
        ("a", None, "no_loan", 1),
        ("b", None, "other_bank", 1),
        ("c", None, "no_queue_id", None),
        ("d", None, "unknown_queue_id", 1),
        ("e", None, "other_loan", None),
        ("f", None, "other_loan", None),
    ]


def test_audit_overwrites_previous_output_unless_rows_are_lost(
    spark, tmp_path, monkeypatch
):
    def run_audit(*rows: dict) -> link_audit.LinkAudit:
        job = link_audit.LinkAudit(sources(spark, 1, payments=list(rows)), tmp_path)
        job.run()
        return job

    run_audit(make_payment(1, "A1", "1"), make_payment(2, "A1", "2"))
    job = run_audit(make_payment(1, "A1", "3"), make_payment(2, "A1", "4"))
    original_audit_payments = link_audit.audit_payments
    monkeypatch.setattr(
        link_audit,
        "audit_payments",
        lambda *tables: original_audit_payments(*tables).limit(0),
    )
    with pytest.raises(DataCheckError, match="payments"):
        run_audit(make_payment(1, "A1", "5"))
    assert job.sound(PAYMENTS).schema == PAYMENTS.schema
    assert values(job.sound(PAYMENTS), "collectedamt") == [3]
    assert values(job.quarantined(PAYMENTS), "collectedamt") == [4]


def test_reconciliation_assigns_payments_to_right_closed_upload_intervals(spark):
    def make_balance_upload(day: int, amount: int | None) -> dict:
        return make_upload(
            "A1",
            inserted_date=june_datetime(day),
            totaloutstanding=amount and Decimal(amount),
        )

    daily_payments = [(1, "7"), (2, "10"), (5, "10"), (6, "5"), (7, "-1"), (20, "9")]
    tables = sources(
        spark,
        rawfile=[
            make_balance_upload(1, 100),
            make_balance_upload(5, 90),
            make_balance_upload(5, 80),
            make_balance_upload(6, None),
            make_balance_upload(12, 70),
        ],
        rawfile_backup=[make_balance_upload(5, 1), make_balance_upload(9, 80)],
        payments=[
            make_payment(1, "A1", amount, collecteddate=june_datetime(day))
            for day, amount in daily_payments
        ],
    )
    result_df = payments.balance_reconciliation(spark, tables)
    assert values(
        result_df, "from_time", "payment_rows", "collected", "unexplained", "verdict"
    ) == [
        (june_datetime(1), 2, 20, 0, "balanced"),
        (june_datetime(5), 2, 4, 4, "too_high"),
        (june_datetime(9), 0, 0, -10, "too_low"),
    ]


def test_censored_account_is_at_risk_only_while_observed(spark):
    payment_events = [
        ("A1", 2, "5"),
        ("A2", 1, "5"),
        ("A2", 7, "5"),
        ("A3", 4, "-5"),
        ("A3", 11, "5"),
    ]
    tables = sources(
        spark,
        rawfile=[
            make_upload(f"A{n}", inserted_date=june_datetime(day))
            for n, day in enumerate([2, 2, 2, 9, 11], 1)
        ],
        payments=[
            make_payment(1, account_id, amount, collecteddate=june_datetime(day, 0))
            for account_id, day, amount in payment_events
        ],
    )
    result_df = payments.recovery_curves(spark, tables, as_of="2026-06-10")
    assert values(
        result_df, "day_no", "at_risk", "paid", "censored", "unpaid_share"
    ) == [
        (0, 4, 1, 0, 0.75),
        (1, 3, 0, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (8, 1, 0, 1, 0.375),
    ]


def test_successful_run_replaces_published_report_and_rejected_run_does_not(spark):
    tables = sources(
        spark, 2, rawfile=[make_upload("A1"), make_upload("A2", inserted_date=JULY_1)]
    )
    result_df = reports.report_publication(spark, tables)
    assert values(
        result_df, "run_no", "disbursementid", "column_count", "last_day_column"
    ) == [
        (1, "A1", 98, "30-Jun-26"),
        (2, "A2", 73, "05-Jul-26"),
        (3, "A2", 73, "05-Jul-26"),
    ]
    empty_df = reports.report_publication(spark, tables, reports.SCHEDULED_RUNS[2:])
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_dial_and_audit_commands_print_output_paths(spark, awkward, tmp_path, capsys):
    period_args = ["--start", "2026-06-01", "--end", "2026-06-30"]
    assert (
        main(["dial", "--data", awkward, *period_args, "--output", f"{tmp_path}/dial"])
        == 0
    )
    assert main(["audit", "--data", awkward, "--output", f"{tmp_path}/audit"]) == 0
    dial_path, audit_path = capsys.readouterr().out.split()
    assert dial_path == f"{tmp_path}/dial/current/bank=53/day=2026-07-01"
    assert not spark.read.parquet(
        f"{audit_path}/table=payments/rows=quarantined"
    ).isEmpty()
