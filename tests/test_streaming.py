"""Tests for incremental jobs: late-arriving data, redelivery, failures and restarts."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from itertools import count, permutations

import pyarrow.parquet as pq
import pytest

from duesight.errors import DataCheckError
from duesight.operators.accounts import union_uploads
from duesight.operators.attempts import CHAT, VOICE, attempts
from duesight.plans.scope import Scope
from duesight.queries.inputs import DEFAULT_REQUEST
from duesight.rules.standard import standard_vocabulary
from duesight.sources import schemas
from duesight.sources.tables import FrameSources
from duesight.streaming.aggregates import (
    BestOutcomes,
    HourlyDiallerStats,
    PaymentTotals,
)
from duesight.streaming.deduplication import SendDeduplicator
from duesight.streaming.labelling import LabelledCalls
from duesight.streaming.loads import ContactTotals, CurrentAccounts
from duesight.streaming.response_gate import ResponseValidator
from duesight.streaming.runner import read_stream
from duesight.streaming.sessions import ChatSessions
from tests.awkward_data import to_arrow_table
from tests.rows import (
    make_voice_call,
    make_df,
    june_datetime,
    make_chat_message,
    make_loan,
    make_chat_send,
    make_payment,
    make_response,
    sources,
    make_upload,
    values,
)

MAY_20 = june_datetime(20).replace(month=5)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes each list of rows to a file and streams one file per micro-batch."""
    file_ids = count()

    def write_and_stream(table: schemas.TableSpec, *batches: list[dict]):
        input_dir = tmp_path / table.name
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
            pq.write_table(to_arrow_table(table, rows), input_dir / "_arriving")
            (input_dir / "_arriving").rename(input_dir / f"{next(file_ids)}.parquet")
        return read_stream(spark, table, str(input_dir), files_per_batch=1)

    return write_and_stream


@pytest.mark.parametrize("compiled_rules", [1000, 0])
def test_calls_are_labelled_exactly_once(
    spark, tmp_path, feed, monkeypatch, compiled_rules
):
    monkeypatch.setattr("duesight.rules.matching.MAX_COMPILED_RULES", compiled_rules)
    job = LabelledCalls(Scope(sources(spark, 1), DEFAULT_REQUEST), f"{tmp_path}/job")
    first_batch = [
        make_voice_call(1, 1, "refused"),
        make_voice_call(1, 1, "refused"),
        make_voice_call(2, 2),
        make_voice_call(1, 3, createddate=MAY_20),
    ]
    for batches in (
        [first_batch],
        [],
        [[make_voice_call(1, 4, "ptp", createddate=june_datetime(1))]],
    ):
        job.start(feed(schemas.VOICE_CALLS, *batches)).awaitTermination()
    assert values(job.read(), "disposition") == [
        "Denied",
        "Denied",
        "Follow-up Required",
    ]


def test_large_cohort_stream_distributes_hot_key_across_tasks(
    spark, tmp_path, feed, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("duesight.operators.sequences.HOT_KEY_ROWS", 100)
    monkeypatch.setattr("duesight.operators.lanes.HOT_KEY_SAMPLE", 1.0)
    loan_ids = [1 if n % 3 == 0 else n % 30 + 1 for n in range(900)]
    calls = [
        make_voice_call(loan_id, n, createddate=june_datetime(1) + timedelta(minutes=n))
        for n, loan_id in enumerate(loan_ids)
    ]
    scope = Scope(sources(spark, 15, voicebot_history=calls), DEFAULT_REQUEST)
    job = LabelledCalls(scope, f"{tmp_path}/job")
    job.start(feed(schemas.VOICE_CALLS, calls)).awaitTermination()

    assert values(job.read(), "voicebotqueueid") == [
        n for n, loan_id in enumerate(loan_ids) if loan_id <= 15
    ]
    rows_per_task_df = (
        job.read().filter("loanmstid = 1").groupBy("_metadata.file_name").count()
    )
    assert max(values(rows_per_task_df, "count")) < 100


def test_large_cohort_stream_does_not_require_call_history(
    spark, tmp_path, feed, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = {
        "rawfile": make_df(spark, schemas.LIVE_UPLOADS, [make_upload("A1")]),
        "loanmst": make_df(spark, schemas.LOANS, [make_loan(1, "A1")]),
    }
    scope = Scope(
        FrameSources(spark, tables), DEFAULT_REQUEST, standard_vocabulary(spark)
    )
    job = LabelledCalls(scope, f"{tmp_path}/job")
    job.start(
        feed(
            schemas.VOICE_CALLS,
            [make_voice_call(1, 1), make_voice_call(2, 2), make_voice_call(None, 3)],
        )
    ).awaitTermination()
    assert values(job.read(), "voicebotqueueid") == [1]


def test_best_outcome_rank_never_increases(spark, tmp_path, feed):
    job = BestOutcomes(Scope(sources(spark, 1), DEFAULT_REQUEST), f"{tmp_path}/job")
    ranks = []
    for calls, messages in [
        ([make_voice_call(1, 1, "refused"), make_voice_call(9, 9, "ptp")], []),
        ([], [make_chat_send(1, 1, "ptp", createddate=june_datetime(2))]),
        ([make_voice_call(1, 2, "xyz", createddate=june_datetime(29))], []),
    ]:
        job.start(
            {VOICE: feed(VOICE.table, calls), CHAT: feed(CHAT.table, messages)}
        ).awaitTermination()
        ranks += values(job.read(), "best_rank")
    assert ranks == [7, 1, 1]


@pytest.mark.parametrize("committed", [False, True])
def test_late_call_updates_event_time_hour_after_crash(
    spark, tmp_path, feed, crash, committed
):
    job = HourlyDiallerStats(spark, f"{tmp_path}/job")
    job.start(
        feed(
            schemas.VOICE_CALLS, [make_voice_call(1, 2, createddate=june_datetime(30))]
        )
    ).awaitTermination()
    with crash(committed):
        job.start(feed(schemas.VOICE_CALLS, [make_voice_call(1, 1)])).awaitTermination()
    late_call = make_voice_call(
        2, 3, createddate=june_datetime(10, 10, 59), recording=None, calltried=4
    )
    job.start(feed(schemas.VOICE_CALLS, [late_call])).awaitTermination()
    assert values(
        job.read(), "hour_start", "attempts", "tries", "talk_seconds", "connect_rate"
    ) == [
        (june_datetime(10), 2, 5, 90, 0.5),
        (june_datetime(30), 1, 1, 90, 1.0),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_late_payment_updates_event_time_month_after_crash(
    spark, tmp_path, feed, crash, committed
):
    job = PaymentTotals(spark, f"{tmp_path}/job")
    with crash(committed):
        job.start(
            feed(schemas.PAYMENTS, [make_payment(1, "A1", "600")])
        ).awaitTermination()
    late_payments = [
        make_payment(1, "A1", "400", collecteddate=june_datetime(2)),
        make_payment(1, "A1", "5", collecteddate=MAY_20),
    ]
    job.start(feed(schemas.PAYMENTS, late_payments, [])).awaitTermination()
    assert values(
        job.read(), "month_start", "total_collected", "last_collected_amount"
    ) == [
        (date(2026, 5, 1), 5, 5),
        (date(2026, 6, 1), 1000, 600),
    ]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, feed):
    job = PaymentTotals(spark, f"{tmp_path}/job")
    query = job.start(feed(schemas.PAYMENTS), every="100 milliseconds")
    try:
        for expected_total in (5, 10):
            feed(schemas.PAYMENTS, [make_payment(1, "A1", "5")])
            # Wait twice: the first call may return based on a file listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.read(), "total_collected") == [expected_total]
    finally:
        query.stop()


def test_deduplication_drops_exact_duplicates_and_keeps_resends(spark, tmp_path, feed):
    job = SendDeduplicator(spark, f"{tmp_path}/job")
    null_key_send = make_chat_send(None, None, createddate=None)
    sends = [
        make_chat_send(1, 1),
        make_chat_send(1, 1),
        null_key_send,
        make_chat_send(1, 2, createddate=MAY_20),
    ]
    job.start(feed(schemas.CHAT_SENDS, [], sends)).awaitTermination()
    job.start(
        feed(schemas.CHAT_SENDS, sends, [make_chat_send(1, 1, isread=True)])
    ).awaitTermination()
    assert values(job.read(), "whatsappqueueid", "isread") == [
        (None, None),
        (1, None),
        (1, True),
        (2, None),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_response_is_emitted_once_regardless_of_arrival_order(
    spark, tmp_path, feed, crash, committed
):
    job = ResponseValidator(spark, f"{tmp_path}/job")

    def run_batch(response_queue_ids: list[int], calls: list[dict]) -> list[int]:
        responses = [
            make_response(1, "Pending", voicebotqueueid=queue_id)
            for queue_id in response_queue_ids
        ]
        job.start(
            feed(schemas.RESPONSES, responses), feed(schemas.VOICE_CALLS, calls)
        ).awaitTermination()
        return values(job.read(), "voicebotqueueid")

    assert (
        run_batch(
            [1, 1, 3, 4],
            [
                make_voice_call(1, 2),
                make_voice_call(1, 3, callduration=15.0),
                make_voice_call(1, 4, bankmstid=7),
            ],
        )
        == []
    )
    with crash(committed):
        run_batch([2], [make_voice_call(1, 1), make_voice_call(1, 1)])
    assert run_batch(
        [5], [make_voice_call(1, 1), make_voice_call(1, 2), make_voice_call(1, 5)]
    ) == [1, 1, 2, 5]


def test_micro_batch_does_not_read_previous_output(spark, tmp_path, feed):
    deduplicator = SendDeduplicator(spark, f"{tmp_path}/sends")
    validator = ResponseValidator(spark, f"{tmp_path}/gate")

    def run_batch(queue_ids: range) -> list[int]:
        responses_df = feed(
            schemas.RESPONSES,
            [make_response(1, "Pending", voicebotqueueid=n) for n in queue_ids],
        )
        queries = [
            deduplicator.start(
                feed(schemas.CHAT_SENDS, [make_chat_send(1, n) for n in queue_ids])
            ),
            validator.start(
                responses_df,
                feed(schemas.VOICE_CALLS, [make_voice_call(1, n) for n in queue_ids]),
            ),
        ]
        for query in queries:
            query.awaitTermination()
        return [
            sum(state.numRowsUpdated for state in query.lastProgress.stateOperators)
            for query in queries
        ]

    run_batch(range(500))
    # Temporarily corrupt the output files so the next batch fails if it reads them.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("*/table/*/part-*")
    }
    for path in original_contents:
        path.write_text("not Parquet")
    assert run_batch(range(499, 501)) == [1, 4]
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert (deduplicator.read().count(), validator.read().count()) == (501, 502)


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, feed):
    job = PaymentTotals(spark, f"{tmp_path}/job")
    job.start(feed(schemas.PAYMENTS, [make_payment(1, "A1", "5")])).awaitTermination()
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(DataCheckError, match="progress of the stream"):
        PaymentTotals(spark, f"{tmp_path}/restored").start(
            feed(schemas.PAYMENTS, [make_payment(1, "A1", "6")])
        )


def test_late_message_merges_two_sessions(spark, tmp_path, feed):
    job = ChatSessions(spark, f"{tmp_path}/job")

    def run_batch(*minute_offsets: float) -> list[tuple]:
        messages = [
            make_chat_message(1, june_datetime(1) + timedelta(minutes=offset))
            for offset in minute_offsets
        ]
        job.start(feed(schemas.CHAT_MESSAGES, messages)).awaitTermination()
        sessions = values(job.read(), "session_start", "session_end", "line_count")
        return [
            (*((ts - june_datetime(1)) / timedelta(minutes=1) for ts in bounds), n)
            for *bounds, n in sessions
        ]

    assert run_batch(10, 10, 70, 100, 130.5) == [
        (10, 10, 2),
        (70, 100, 2),
        (130.5, 130.5, 1),
    ]
    assert run_batch(40) == [(10, 100, 5), (130.5, 130.5, 1)]
    assert run_batch(0, 130.5) == [(0, 100, 6), (130.5, 130.5, 2)]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_keeps_latest_upload_regardless_of_load_order(spark, tmp_path, order):
    loads = [
        ([make_upload("A1", customername="old"), make_upload(None)], []),
        (
            [make_upload("A1", inserted_date=june_datetime(9))],
            [make_upload("A2", customername="archived")],
        ),
        ([], [make_upload("A1", inserted_date=june_datetime(9), customername="a tie")]),
    ]
    table = CurrentAccounts(spark, str(tmp_path))
    for delivery_number, load_index in enumerate([*order, order[0]]):
        live_df, archive_df = (
            make_df(spark, schemas.LIVE_UPLOADS, rows) for rows in loads[load_index]
        )
        table.apply(union_uploads(live_df, archive_df), f"delivery {delivery_number}")
    assert values(table.read(), "disbursementid", "customername", "source_table") == [
        ("A1", None, "rawfile"),
        ("A2", "archived", "rawfile_backup"),
    ]


def test_contact_totals_count_each_load_once(spark, tmp_path, crash):
    def apply_load(load_id: str, *calls: dict) -> ContactTotals:
        totals = ContactTotals(spark, str(tmp_path))
        totals.apply(
            attempts(make_df(spark, schemas.VOICE_CALLS, calls), VOICE), load_id
        )
        return totals

    late_calls = (
        make_voice_call(1, 2, createddate=june_datetime(1), calltried=3),
        make_voice_call(1, 3, createddate=MAY_20),
    )
    apply_load("monday", make_voice_call(1, 1), make_voice_call(1, 1))
    with crash(committed=False):
        apply_load("tuesday", *late_calls)
    apply_load("tuesday", *late_calls)
    totals = apply_load("monday", make_voice_call(1, 1), make_voice_call(1, 1))
    assert values(
        totals.read(), "month_start", "attempt_rows", "tries", "last_time"
    ) == [
        (date(2026, 5, 1), 1, 1, MAY_20),
        (date(2026, 6, 1), 3, 5, june_datetime(10)),
    ]
