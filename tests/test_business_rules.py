"""Business rule tests on small inputs with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from duesight.operators.relational import with_columns
from duesight.plans.report import build_report
from duesight.plans.scope import Scope
from duesight.queries import accounts, channels, outcomes, reports, responses
from duesight.queries.inputs import DEFAULT_REQUEST
from duesight.request import Policy
from tests.rows import (
    make_voice_call,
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


def test_base_accounts_keep_latest_upload_and_prefer_live_table_on_ties(spark):
    tables = sources(
        spark,
        3,
        rawfile=[
            make_upload("A1", customername="live"),
            make_upload("A2", customername="live"),
        ],
        rawfile_backup=[
            make_upload("A1", customername="archived"),
            make_upload("A2", customername="archived", inserted_date=june_datetime(2)),
            make_upload("A3", customername="archived only"),
        ],
    )
    actual = values(
        accounts.base_accounts(spark, tables), "disbursementid", "customername"
    )
    assert actual == [("A1", "live"), ("A2", "archived")]


def test_null_active_flag_takes_precedence_over_active_loan(spark):
    loans = [
        make_loan(1, "A1"),
        make_loan(2, "A1", isactive=False),
        make_loan(5, "A2"),
        make_loan(3, "A2", isactive=None),
    ]
    result_df = accounts.base_accounts(spark, sources(spark, 2, loanmst=loans))
    assert values(result_df, "loanmstid", "loan_status") == [
        (1, "Active"),
        (3, "Inactive"),
    ]


def test_mobile_is_invalid_only_if_null_or_exact_placeholder(spark):
    mobiles = ["0", "nan", None, "", "NaN"]
    uploads = [
        make_upload(f"A{n}", mobileno=mobile)
        for n, mobile in enumerate(mobiles, start=1)
    ]
    tables = sources(spark, 5, rawfile=uploads)
    assert values(reports.report_pages(spark, tables), "mobileno") == ["", "NaN"]
    assert (
        values(accounts.excluded_accounts(spark, tables), "reason")
        == ["bad_mobile"] * 3
    )


def test_response_flags_require_long_call_but_promise_counts_only_exclude_short_calls(
    spark,
):
    tables = sources(
        spark,
        1,
        voicebot_history=[
            make_voice_call(1, 1, callduration=15.0),
            make_voice_call(1, 2, callduration=16.0),
        ],
        responses=[
            make_response(1, "Pending", voicebotqueueid=queue_id)
            for queue_id in (1, 2, 3)
        ],
    )
    assert values(responses.voice_response_flags(spark, tables), "voicebotqueueid") == [
        2
    ]
    assert values(responses.promise_counts(spark, tables), "voice_ptp_count") == [2]


def test_missing_response_table_is_treated_as_empty(spark):
    tables = sources(
        spark,
        1,
        voicebot_history=[make_voice_call(1, 1)],
        whatsapp_history=[make_chat_send(1, 1)],
    )
    del tables.frames["responses"]
    assert responses.voice_response_flags(spark, tables).collect() == []
    assert responses.chat_response_flags(spark, tables).collect() == []
    assert values(
        reports.contact_totals(spark, tables), "total_attempts", "total_ptp"
    ) == [(2, 0)]


def test_chat_promise_outranks_voice_promise(spark):
    logs = {
        "voicebot_history": [make_voice_call(1, 1, "ptp")],
        "whatsapp_history": [make_chat_send(1, 1, "ptp")],
    }
    result_df = outcomes.best_disposition(spark, sources(spark, 1, **logs))
    assert values(result_df, "best_channel", "best_rank") == [("WhatsApp", 1)]


def test_channel_summaries_count_rows_and_latest_call_counts_attempts(spark):
    calls = [
        make_voice_call(1, 1, calltried=3),
        make_voice_call(1, 2, calltried=2, callid=""),
    ]
    tables = sources(spark, 1, voicebot_history=calls)
    assert values(channels.channel_summaries(spark, tables), "row_count") == [2]
    assert values(channels.latest_call(spark, tables), "voice_attempts") == [3]


def test_representative_chat_prefers_delivered_message_without_text(spark):
    messages = [
        make_chat_send(1, 1, isdelivered=True),
        make_chat_send(1, 2, "hi", isread=True, createddate=june_datetime(20)),
    ]
    result_df = channels.representative_chat(
        spark, sources(spark, 1, whatsapp_history=messages)
    )
    assert values(result_df, "chat_queue_id", "chat_label") == [(1, "NO ANSWER")]


def test_transcript_keeps_empty_lines_and_drops_system_messages(spark):
    # These chat messages are synthetic test data.
    messages = [
        make_chat_message(1, june_datetime(3), "c"),
        make_chat_message(1, june_datetime(2), "b"),
        make_chat_message(1, june_datetime(1), None),
        make_chat_message(1, june_datetime(2), "reminder", assignedto="System"),
    ]
    result_df = channels.chat_transcript(
        spark, sources(spark, 1, whatsapp_messages=messages)
    )
    assert values(result_df, "all_messages", "line_count") == [(" | b | c", 3)]


def test_late_response_sets_last_connected_date_after_period_end(spark):
    tables = sources(
        spark,
        1,
        whatsapp_history=[make_chat_send(1, 1, createddate=june_datetime(30))],
        responses=[
            make_response(
                1, "Denied", whatsappqueueid=1, responsedatetime=datetime(2026, 7, 2)
            )
        ],
    )
    assert values(channels.last_connection(spark, tables), "last_connected_date") == [
        date(2026, 7, 2)
    ]


def test_redial_can_override_disposition_of_another_day(spark):
    calls = [
        make_voice_call(1, 7, "refused", createddate=june_datetime(1)),
        make_voice_call(1, 7, "other", createddate=june_datetime(2)),
    ]
    timeline_df = reports.daily_timeline(
        spark, sources(spark, 1, voicebot_history=calls)
    )
    assert values(timeline_df, "day_01_jun_26", "day_02_jun_26", "day_03_jun_26") == [
        ("Other", "Other", "")
    ]


def test_report_rows_for_paying_and_uncontacted_accounts(spark):
    tables = sources(
        spark,
        2,
        rawfile=[
            make_upload("A1", emiamount=Decimal(1000), branchcode="007"),
            make_upload("A2"),
        ],
        voicebot_history=[make_voice_call(1, 1, recording="x")],
        payments=[
            make_payment(1, "A1", "400"),
            make_payment(1, "A1", "600", collecteddate=june_datetime(11)),
        ],
    )
    paying, uncontacted = (
        build_report(Scope(tables, DEFAULT_REQUEST)).orderBy("disbursementid").collect()
    )
    assert (paying.last_collected_amount, paying.total_collected) == (600, 1000)
    assert (paying.collection_ge_emi, paying.resolve_pos) == (1000, 1000)
    assert (paying.voice_cn_nc, paying.voice_cn_flag, paying.branchcode) == (
        "",
        0,
        "'007'",
    )
    assert (uncontacted.total_attempts, uncontacted.best_disposition) == (0, "")
    assert (
        uncontacted.attempted,
        uncontacted.total_collected,
        uncontacted.branchcode,
    ) == (None,) * 3


def test_response_aware_policy_populates_promise_columns(spark):
    tables = sources(
        spark,
        2,
        voicebot_history=[make_voice_call(1, 1, "Promise for Friday")],
        whatsapp_history=[make_chat_send(2, 1)],
        responses=[
            make_response(
                1, "Pending", voicebotqueueid=1, promisedatetime=june_datetime(19)
            ),
            make_response(
                2, "Pending", whatsappqueueid=1, promisedatetime=june_datetime(25)
            ),
        ],
    )
    columns = (
        "disbursementid",
        "best_disposition",
        "ptp_type",
        "best_ptp_date",
        "chat_ptp_date",
    )
    response_aware_request = replace(
        DEFAULT_REQUEST, policy=Policy(response_aware=True)
    )
    assert values(build_report(Scope(tables, response_aware_request)), *columns) == [
        ("A1", "PTP - Date", "Promise for Friday", date(2026, 6, 19), None),
        (
            "A2",
            "PTP - WhatsApp",
            "PTP (Promise To Pay)",
            date(2026, 6, 25),
            date(2026, 6, 25),
        ),
    ]


def test_message_counts_as_read_when_reply_is_inferred_or_flagged(spark):
    messages = [
        make_chat_send(1, 1, createddate=june_datetime(5)),
        make_chat_send(1, 2, createddate=june_datetime(20)),
    ]
    tables = sources(
        spark,
        1,
        whatsapp_history=messages,
        whatsapp_messages=[make_chat_message(1, june_datetime(6))],
    )
    infer_replies_request = replace(DEFAULT_REQUEST, policy=Policy(infer_replies=True))
    assert values(channels.chat_funnel(spark, tables), "chat_read_count") == [0]
    assert values(
        channels.chat_funnel(spark, tables, infer_replies_request), "chat_read_count"
    ) == [1]

    tables.frames["whatsapp_history"] = with_columns(
        tables.frames["whatsapp_history"], Received_After_Send="true"
    )
    assert values(channels.chat_funnel(spark, tables), "chat_read_count") == [2]
    assert values(channels.representative_chat(spark, tables), "chat_label") == [
        "Not Categorized"
    ]


def test_only_active_settlement_overrides_final_disposition(spark):
    deal_text = "promised a settlement"
    calls = [
        make_voice_call(1, 1, deal_text, createddate=june_datetime(15)),
        make_voice_call(2, 2, deal_text, createddate=june_datetime(14)),
        make_voice_call(3, 3, deal_text, createddate=june_datetime(20)),
        make_voice_call(3, 4, "refused", createddate=june_datetime(21)),
        make_voice_call(4, 5, "refused", createddate=june_datetime(19)),
        make_voice_call(4, 6, deal_text, createddate=june_datetime(20)),
        make_voice_call(5, 7, deal_text, createddate=june_datetime(20), recording=None),
    ]
    result_df = outcomes.settlement_states(
        spark, sources(spark, 6, voicebot_history=calls)
    )
    assert values(result_df, "loanmstid", "deal_status", "final_disposition") == [
        (1, "active", "Settlement"),
        (2, "expired", "Follow-up Required"),
        (3, "withdrawn", "Follow-up Required"),
        (4, "active", "Settlement"),
        (5, "none", "Follow-up Required"),
        (6, "none", None),
    ]


def test_deal_agreed_before_short_period_remains_active(spark):
    calls = [
        make_voice_call(
            1, 1, "promised a settlement", createddate=datetime(2026, 5, 30)
        )
    ]
    request = DEFAULT_REQUEST.over("2026-06-01", "2026-06-05")
    result_df = outcomes.settlement_states(
        spark, sources(spark, 1, voicebot_history=calls), request
    )
    assert values(
        result_df, "best_disposition", "deal_status", "final_disposition"
    ) == [(None, "active", "Settlement")]
