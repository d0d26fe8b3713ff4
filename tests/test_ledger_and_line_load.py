"""Tests for LIFO reversal matching, ledger publishing and dialler line load."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from duesight import DataCheckError, ParquetSources
from duesight.cli import main
from duesight.operators.reversals import pair_reversals
from duesight.plans import ledger
from duesight.queries.dialling import dialler_line_load
from duesight.queries.payments import net_payment_ledger
from duesight.sources.schemas import PAYMENTS
from tests.comparison import assert_same_rows, get_data_dir
from tests.rows import (
    make_blast_call,
    make_voice_call,
    make_df,
    june_datetime,
    make_payment,
    sources,
    values,
)


def brute_force_match_reversals(payments: list) -> list[tuple]:
    valid_rows = []
    results = []
    receipts = defaultdict(list)
    for row in payments:
        if row.collectedamt and None not in (
            row.bankmstid,
            row.loanmstid,
            row.collecteddate,
        ):
            valid_rows.append(row)
        else:
            results.append((*row, "unusable", None))

    def sort_key(row) -> tuple:
        return (
            row.collecteddate,
            row.collectedamt < 0,
            row.disbursementid is None,
            row.disbursementid or "",
        )

    for row in sorted(valid_rows, key=sort_key):
        open_receipts = receipts[row.bankmstid, row.loanmstid, abs(row.collectedamt)]
        if row.collectedamt > 0:
            open_receipts.append(row)
        elif open_receipts:
            receipt = open_receipts.pop()
            results += [
                (*receipt, "reversed", row.collecteddate),
                (*row, "reversal", receipt.collecteddate),
            ]
        else:
            results.append((*row, "unmatched", None))
    return results + [
        (*row, "standing", None) for rows in receipts.values() for row in rows
    ]


def test_pair_reversals_matches_brute_force_regardless_of_skew(spark, hot_keys):
    choose = random.Random(5).choice
    amounts = ["5", "-5", "5", "-5", "7", "-7", "0"]
    rows = [
        make_payment(choose([1, 1, 2, None]), choose(["A", "b", None]), choose(amounts))
        | {
            "collecteddate": june_datetime(choose([1, 2]), 10, choose([0, 1, 7, 30])),
            "bankmstid": choose([53, 53, 7]),
        }
        for _ in range(400)
    ]
    payments_df = make_df(spark, PAYMENTS, rows)
    assert_same_rows(
        pair_reversals(payments_df).collect(),
        brute_force_match_reversals(payments_df.collect()),
    )


def test_net_payment_ledger(spark):
    data_dir = get_data_dir("sf0.01")
    expected = brute_force_match_reversals(
        ParquetSources(spark, data_dir).read(PAYMENTS).collect()
    )
    assert_same_rows(net_payment_ledger(spark, data_dir).collect(), expected)


def test_rerun_overwrites_ledger_unless_reconciliation_fails(
    spark, awkward, tmp_path, monkeypatch
):
    assert main(["ledger", "--data", awkward, "--output", str(tmp_path)]) == 0
    payments = [make_payment(1, "A1", amount) for amount in ("5", "5", "-5", "-3", "0")]
    payment_ledger = ledger.PaymentLedger(
        sources(spark, payments=payments), str(tmp_path)
    )
    payment_ledger.publish()
    monkeypatch.setattr(
        ledger, "pair_reversals", lambda df: pair_reversals(df.distinct())
    )
    with pytest.raises(
        DataCheckError, match="holds 4 rows of -3.00 in all, but .* 5 rows of 2.00"
    ):
        payment_ledger.publish()
    assert {
        part: values(payment_ledger.read(part), "collectedamt")
        for part in ledger.STATES_BY_PARTITION
    } == {
        "standing": [5],
        "paired": [-5, 5],
        "quarantined": [-3, 0],
    }


def test_ledger_is_empty_without_payments(spark):
    assert net_payment_ledger(spark, sources(spark)).collect() == []


def test_line_load_treats_calls_as_half_open_intervals(spark):
    def timing(seconds: float, duration: float | None, **overrides) -> dict:
        return {
            "createddate": june_datetime(10, 9, 59) + timedelta(seconds=seconds),
            "callduration": duration,
            **overrides,
        }

    calls = [
        make_voice_call(1, 1, **timing(-86_400, 1e300)),
        *[make_voice_call(None, None, **timing(0, 60.2))] * 2,
        make_voice_call(3, 3, **timing(60.999999, 0)),
        make_voice_call(4, 4, **timing(61, 5)),
        make_voice_call(5, 5, **timing(66, 5)),
        *(
            make_voice_call(6, 6, **timing(61, invalid))
            for invalid in (None, -1, float("nan"), float("inf"))
        ),
        make_voice_call(7, 7, **timing(61, 5, bankmstid=None)),
    ]
    result_df = dialler_line_load(
        spark,
        sources(spark, voicebot_history=calls, blaster_history=[make_blast_call(1, 1)]),
    )
    assert values(
        result_df, "channel", "hour_start", "calls", "peak_lines", "peak_time"
    ) == [
        ("Blaster", june_datetime(10), 1, 1, june_datetime(10)),
        ("VoiceBot", june_datetime(9, 9), 1, 1, june_datetime(9, 9, 59)),
        ("VoiceBot", june_datetime(10, 9), 1, 2, june_datetime(10, 9, 59)),
        ("VoiceBot", june_datetime(10), 3, 3, timing(60.999999, 0)["createddate"]),
    ]
