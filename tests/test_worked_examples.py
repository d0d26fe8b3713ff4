"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from duesight.queries import (
    accounts,
    channels,
    dialling,
    outcomes,
    payments,
    quality,
    reports,
    responses,
)
from tests.awkward_data import write_tables
from tests.rows import (
    make_blast_call,
    make_voice_call,
    june_datetime,
    make_chat_message,
    make_loan,
    make_chat_send,
    make_payment,
    make_response,
    make_upload,
    values,
)

MAY_20 = datetime(2026, 5, 20, 10)
JULY_1 = datetime(2026, 7, 1)
UNANSWERED = {"recording": None}

VOCABULARY = {
    "disposition_rules": [
        (1, "voice_connected", "contains", "PAY", None, None, "Paid"),
        (2, "voice_connected", "contains", "NO", None, None, "Denied"),
        (3, "blast_connected", "contains", "PAY", None, 1.0, "Paid"),
        (4, "chat", "contains", "PAY", None, None, "Paid"),
        (5, "prior_voice", "contains", "NO", None, None, "Denied"),
        (6, "carrier", "code", "BUSY", None, None, "Line busy"),
        (7, "carrier", "code", "BUSY", None, None, "Shadowed"),
    ],
    "disposition_ranking": [
        (1, "Paid", 1.0, "Good"),
        (2, "Already Paid", 2.0, "Good"),
        (3, "PTP", 3.0, "Good"),
        (4, "Denied", 7.0, "Bad"),
    ],
}


def day(day_of_month: int) -> date:
    return date(2026, 6, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. Loans 1 to ``cohort_size`` map to accounts A1, A2, ..."""

    def run_query(query, cohort_size: int = 0, **tables: list):
        loan_ids = range(1, cohort_size + 1)
        default_tables = {
            "rawfile": [make_upload(f"A{loan_id}") for loan_id in loan_ids],
            "loanmst": [make_loan(loan_id, f"A{loan_id}") for loan_id in loan_ids],
        }
        return query(
            spark, write_tables(tmp_path, {**VOCABULARY, **default_tables, **tables})
        )

    return run_query


def collect_rows(df) -> list[tuple]:
    return values(df, *df.columns)


def test_prior_best_disposition(run):
    eligible_fields = {"createddate": MAY_20, "campaignmstid": 2}
    calls = [
        make_voice_call(1, 1, "no", callduration=15.0, **eligible_fields),
        make_voice_call(2, 2, "no", callduration=15.5, callid="", **eligible_fields),
        make_voice_call(3, 3, " zeta ", **eligible_fields),
        make_voice_call(3, None, "alpha:", **eligible_fields),
        make_voice_call(4, 4, "no", createddate=MAY_20, campaignmstid=7),
        make_voice_call(4, 4, "no", createddate=june_datetime(1, 0), campaignmstid=2),
    ]
    response_rows = [
        make_response(1, "Pending", voicebotqueueid=queue_id) for queue_id in (1, 2)
    ]
    response_rows += [
        make_response(5, status, whatsappqueueid=3)
        for status in ("Denied", "Claim_Expired")
    ]
    sends = [make_chat_send(5, 3, createddate=MAY_20, campaignmstid=1283)]
    result_df = run(
        outcomes.prior_best_disposition,
        5,
        voicebot_history=calls,
        whatsapp_history=sends,
        responses=response_rows,
    )
    assert collect_rows(result_df) == [
        (1, 7, "Refused to Pay", "Bad"),
        (2, 3, "PTP", "Good"),
        (3, 999, "alpha:", "Not Categorized"),
        (5, 2, "Already Paid", "Good"),
    ]


def test_latest_disposition(run):
    calls = [
        make_voice_call(1, 1, "no", createddate=june_datetime(10, 8)),
        make_voice_call(1, 2, "pay", createddate=june_datetime(9)),
        make_voice_call(2, None, "pay"),
        make_voice_call(2, 3, "no"),
        make_voice_call(2, 4, "xyz"),
        make_voice_call(3, 5, "pay"),
        make_voice_call(3, 5, "no"),
    ]
    result_df = run(
        outcomes.latest_disposition,
        4,
        voicebot_history=calls,
        whatsapp_history=[make_chat_send(1, 1, "pay")],
    )
    assert collect_rows(result_df) == [
        (1, "Denied", "Bad", "VoiceBot", day(10)),
        (2, "Other", "Not Categorized", "VoiceBot", day(10)),
        (3, "Denied", "Bad", "VoiceBot", day(10)),
    ]


def test_latest_channel_disposition(run):
    calls = [
        make_voice_call(1, 1, "pay", createddate=june_datetime(9)),
        make_voice_call(1, 2, "no", createddate=june_datetime(10, 8)),
        make_voice_call(1, 3, "xyz"),
        make_voice_call(1, 4, "Paid", **UNANSWERED),
    ]
    sends = [make_chat_send(1, 1, createddate=june_datetime(2))]
    result_df = run(
        outcomes.latest_channel_disposition,
        2,
        voicebot_history=calls,
        whatsapp_history=sends,
    )
    assert collect_rows(result_df) == [
        (1, "Denied", "Bad", day(10), "No Answer", "Positive", day(2), None, None, None)
    ]


def test_latest_blast(run):
    blasts = [
        make_blast_call(1, None, "later by null", calltried=3),
        make_blast_call(1, 1, "settlement", callduration=59.9),
        make_blast_call(2, 2, " settlement: ", callduration=None),
        make_blast_call(3, 3, "17-busy", callconnected=None),
        make_blast_call(3, 9, calltried=0),
        make_blast_call(4, 4, " ", conclusion="b"),
        make_blast_call(4, 4, " ", conclusion="a"),
    ]
    assert collect_rows(run(channels.latest_blast, 4, blaster_history=blasts)) == [
        (1, 4, 2, 0, day(10), 1, True, "Other", 59.9, None),
        (2, 1, 1, 0, day(10), 2, True, "settlement", None, None),
        (3, 1, 0, 1, day(10), 3, False, "Line busy", 90, None),
        (4, 2, 2, 0, day(10), 4, True, "No Response", 90, "a"),
    ]


def test_latest_connected_call(run):
    calls = [
        make_voice_call(1, 1, conclusion="older", createddate=june_datetime(9)),
        make_voice_call(1, 2, recording="é"),
        make_voice_call(1, 3, recording="-", createddate=june_datetime(11)),
        make_voice_call(2, None, conclusion="a"),
        make_voice_call(2, 4),
        make_voice_call(2, 4, conclusion="b"),
    ]
    result_df = run(channels.latest_connected_call, 2, voicebot_history=calls)
    assert collect_rows(result_df) == [
        (1, june_datetime(10), None, "é"),
        (2, june_datetime(10), "b", "rec.wav"),
    ]


def test_latest_responses(run):
    response_rows = [
        make_response(
            1, "Pending", voicebotqueueid=1, responsedatetime=june_datetime(20)
        ),
        make_response(1, "Terminated", responsedatetime=june_datetime(19)),
        make_response(1, "Pending", responsedatetime=JULY_1),
        make_response(
            1, "Denied", voicebotqueueid=2, promisedatetime=june_datetime(25)
        ),
        make_response(1, "Pending", whatsappqueueid=7),
        make_response(1, "Broken", whatsappqueueid=7),
    ]
    result_df = run(
        responses.latest_responses,
        1,
        responses=response_rows,
        voicebot_history=[make_voice_call(1, 1, callduration=15.0)],
    )
    voice_response = (june_datetime(10), "Denied", june_datetime(25), 2)
    assert collect_rows(result_df) == [
        (
            1,
            *voice_response,
            None,
            *voice_response,
            june_datetime(10),
            "Broken",
            None,
            7,
        )
    ]


def test_connection_flags(run):
    result_df = run(
        channels.connection_flags,
        4,
        voicebot_history=[
            make_voice_call(1, 1, **UNANSWERED),
            make_voice_call(4, 2, callid=""),
        ],
        blaster_history=[make_blast_call(1, 1)],
        whatsapp_history=[make_chat_send(2, 1), make_chat_send(3, 2, isdelivered=True)],
        responses=[
            make_response(9, "Denied", whatsappqueueid=1, responsedatetime=MAY_20),
            make_response(3, "", whatsappqueueid=2),
        ],
    )
    assert collect_rows(result_df) == [
        (1, 1, 1, 0, 1, None),
        (2, 1, 1, 0, 0, 1),
        (3, 1, 0, 0, 0, 0),
    ]


def test_connected_call_durations(run):
    calls = [
        make_voice_call(1, 1, callduration=None),
        make_voice_call(1, 2, callduration=500.0, **UNANSWERED),
    ]
    blasts = [
        make_blast_call(1, 9),
        make_blast_call(2, 1, callduration=7.0),
        make_blast_call(2, 1, callduration=0.0),
    ]
    result_df = run(
        channels.connected_call_durations,
        2,
        voicebot_history=calls,
        blaster_history=blasts,
    )
    assert collect_rows(result_df) == [(1, None, 90, 0), (2, 0, 7, None)]


def test_communication_summary(run):
    calls = [
        make_voice_call(1, 1, "pay", calltried=5),
        make_voice_call(1, None, **UNANSWERED),
        make_voice_call(2, 2, "pay", callid=None),
    ]
    result_df = run(reports.communication_summary, 3, voicebot_history=calls)
    columns = [
        "voice_row_count",
        "voice_connected_rows",
        "voice_last_disposition",
        "chat_row_count",
    ]
    assert values(result_df, "loanmstid", "best_disposition", *columns) == [
        (1, "Paid", 2, 1, "No Answer", None),
        (2, None, 1, 1, None, None),
        (3, None, None, None, None, None),
    ]


def test_collections_report_short_range(run):
    calls = [
        make_voice_call(
            1, 1, "no", createddate=june_datetime(14, 23, 59), campaignmstid=2
        ),
        make_voice_call(1, 2, "pay", createddate=june_datetime(15, 0), calltried=2),
        make_voice_call(1, None, createddate=june_datetime(17, 23, 59), **UNANSWERED),
        make_voice_call(1, 3, "no", createddate=june_datetime(17, 23, 59)),
        make_voice_call(1, 4, "pay", createddate=june_datetime(18, 0)),
    ]
    result_df = run(
        reports.collections_report_short_range,
        2,
        rawfile=[
            make_upload("A1", inserted_date=june_datetime(17)),
            make_upload("A2", inserted_date=june_datetime(14)),
        ],
        voicebot_history=calls,
        whatsapp_history=[make_chat_send(1, 1, createddate=june_datetime(16))],
        responses=[
            make_response(
                1, "Pending", whatsappqueueid=1, responsedatetime=june_datetime(25)
            )
        ],
    )
    day_columns = [f"day_{day_of_month}_jun_26" for day_of_month in (15, 16, 17)]
    columns = [
        "disbursementid",
        "total_attempts",
        "prior_disposition",
        "last_connected_date",
        *day_columns,
    ]
    assert values(result_df, *columns) == [
        ("A1", 5, "Refused to Pay", day(25), "Paid", "", "No Communication")
    ]


def test_attempt_log(run):
    result_df = run(
        outcomes.attempt_log,
        1,
        voicebot_history=[make_voice_call(1, 1, "PTP")] * 2
        + [make_voice_call(1, 2, calltried=0), make_voice_call(2, 3)],
        whatsapp_history=[
            make_chat_send(1, 4, "pay"),
            make_chat_send(1, 5, issent=None),
        ],
        blaster_history=[make_blast_call(1, None, callconnected=None)],
    )
    timestamp_and_date = (june_datetime(10), day(10))
    assert collect_rows(result_df) == [
        (
            1,
            "Blaster",
            None,
            *timestamp_and_date,
            "No Answer",
            999,
            "Not Contactable",
            0,
            1,
            0,
            None,
        ),
        *[(1, "VoiceBot", 1, *timestamp_and_date, "PTP", 3, "Good", 1, 1, 1, "PTP")]
        * 2,
        (1, "WhatsApp", None, *timestamp_and_date, "Paid", 1, "Good", 1, 2, 0, None),
    ]


CHAT_MESSAGE_ROWS = [
    make_chat_message(1, june_datetime(1, 9), "b", assignedto="system"),
    make_chat_message(1, june_datetime(1, 9), None),
    make_chat_message(1, june_datetime(1, 8), "c"),
    make_chat_message(1, june_datetime(2), assignedto="System"),
    make_chat_message(1, june_datetime(30, 23, 59), "last", assignedto=""),
    make_chat_message(1, JULY_1),
    make_chat_message(1, None),
    make_chat_message(None, june_datetime(3)),
    make_chat_message(2, june_datetime(3)),
]


def test_chat_reply_days(run):
    assert collect_rows(
        run(channels.chat_reply_days, 1, whatsapp_messages=CHAT_MESSAGE_ROWS)
    ) == [(1, day(1)), (1, day(30))]


def test_daily_chat_transcripts(run):
    result_df = run(
        channels.daily_chat_transcripts, 1, whatsapp_messages=CHAT_MESSAGE_ROWS
    )
    assert collect_rows(result_df) == [
        (1, day(1), "c |  | b", 3),
        (1, day(30), "last", 1),
    ]


def test_carrier_failure_codes(run):
    loan_outcomes = [
        (1, " 24-Bu sy:"),
        (1, "busy"),
        (None, "BUSY"),
        (2, "SIP-486"),
        (2, None),
    ]
    calls = [
        make_voice_call(loan_id, 1, text, **UNANSWERED)
        for loan_id, text in loan_outcomes
    ] + [make_voice_call(3, 1, "busy")]
    assert collect_rows(run(quality.carrier_failure_codes, voicebot_history=calls)) == [
        ("VoiceBot", "", None, 1, 1),
        ("VoiceBot", "BUSY", "Line busy", 3, 1),
        ("VoiceBot", "SIP486", None, 1, 1),
    ]


def test_account_day_grid(run):
    payment_rows = [
        make_payment(1, "other", "10", collecteddate=june_datetime(2)),
        make_payment(1, "A1", "-4", collecteddate=june_datetime(30)),
    ]
    calls = [make_voice_call(1, 1, createddate=june_datetime(2))] * 2
    result_rows = collect_rows(
        run(
            accounts.account_day_grid,
            1,
            payments=payment_rows,
            voicebot_history=calls,
            whatsapp_messages=CHAT_MESSAGE_ROWS,
        )
    )
    assert result_rows == [
        (1, day(1), 0, 0, 0, True, 0, 0),
        (1, day(2), 2, 0, 0, False, 10, 10),
        *(
            (1, day(day_of_month), 0, 0, 0, False, 0, 10)
            for day_of_month in range(3, 30)
        ),
        (1, day(30), 0, 0, 0, True, -4, 6),
    ]


def test_disposition_lookup(run):
    aliases = [
        (2, "paid", "Second", "PTP"),
        (1, " PAID ", "Settled", "denied"),
        (3, "lost", "Lost", "nowhere"),
    ]
    ranking = [
        (1, "Paid", 1.0, "Good"),
        (2, "Denied", 7.0, "Worse"),
        (3, "DENIED", 7.0, "Bad"),
    ]
    result_df = run(
        quality.disposition_lookup,
        disposition_aliases=aliases,
        disposition_ranking=ranking,
    )
    assert collect_rows(result_df) == [
        ("DENIED", "DENIED", 7, "Bad", 0, 2),
        ("LOST", "Lost", None, None, 1, 0),
        ("PAID", "Settled", 7, "Bad", 2, 1),
    ]


def test_rule_hit_counts(run):
    calls = [make_voice_call(1, 1, "no pay")] * 2 + [
        make_voice_call(1, 2, deposition="no"),
        make_voice_call(1, 3, "pay", **UNANSWERED),
    ]
    blasts = [
        make_blast_call(1, 1, "pay", callduration=seconds)
        for seconds in (None, 0.0, 0.5)
    ]
    assert collect_rows(
        run(quality.rule_hit_counts, voicebot_history=calls, blaster_history=blasts)
    ) == [
        (1, "voice_connected", 2, 2),
        (2, "voice_connected", 3, 1),
        (3, "blast_connected", 2, 2),
        (4, "chat", 0, 0),
    ]


def test_unranked_outcome_texts(run):
    calls = [
        make_voice_call(1, 1, " huh:"),
        make_voice_call(None, 2, "HUH", createddate=MAY_20),
        make_voice_call(1, 3, "pay"),
        make_voice_call(1, 4, "ptp:"),
    ]
    blasts = [make_blast_call(1, 1, createddate=None)]
    result_df = run(
        quality.unranked_outcome_texts, voicebot_history=calls, blaster_history=blasts
    )
    assert collect_rows(result_df) == [
        ("Blaster", "", 1, 1, None, None),
        ("VoiceBot", "HUH", 2, 1, MAY_20, june_datetime(10)),
    ]


def test_disposition_movement(run):
    prior_calls = [
        make_voice_call(loan_id, None, "PTP", createddate=MAY_20, campaignmstid=2)
        for loan_id in (1, 2, 3, 4)
    ]
    current_calls = [
        make_voice_call(1, 1, "pay"),
        make_voice_call(2, 2, "PTP"),
        make_voice_call(3, 3, "no"),
    ]
    assert collect_rows(
        run(
            outcomes.disposition_movement,
            5,
            voicebot_history=prior_calls + current_calls,
        )
    ) == [
        (None, None, 1, 0, 0, 0),
        ("Good", None, 1, 0, 0, 0),
        ("Good", "Bad", 1, 0, 0, 1),
        ("Good", "Good", 2, 1, 1, 0),
    ]


def test_source_profile(run):
    result_df = run(
        quality.source_profile,
        whatsapp_messages=[
            make_chat_message(1, MAY_20, ""),
            make_chat_message(1, MAY_20, ""),
            make_chat_message(None, None, None),
        ],
    )
    assert collect_rows(
        result_df.filter("column_name IN ('content', 'assignedto', 'collectedamt')")
    ) == [
        ("payments", "collectedamt", 0, 0, 0, 0),
        ("whatsapp_messages", "assignedto", 3, 3, 2, 1),
        ("whatsapp_messages", "content", 1, 3, 2, 1),
    ]


def test_join_row_count_check(run):
    calls = [make_voice_call(1, 1, calltried=0)] * 3 + [
        make_voice_call(2, 2, createddate=MAY_20),
        make_voice_call(9, 3),
    ]
    response_rows = [make_response(2, "", responsedatetime=MAY_20)]
    result_df = run(
        quality.join_row_count_check, 2, voicebot_history=calls, responses=response_rows
    )
    assert collect_rows(
        result_df.filter("table_name IN ('payments', 'responses', 'voicebot_history')")
    ) == [
        ("payments", 2, 2, 2, 0, 0, True),
        ("responses", 2, 2, 1, 0, 1, True),
        ("voicebot_history", 2, 4, 1, 1, 3, False),
    ]


def test_filter_funnel(run):
    calls = [
        make_voice_call(1, 1, bankmstid=None),
        make_voice_call(1, 1, createddate=JULY_1),
        make_voice_call(1, 1, createddate=None),
        make_voice_call(None, 1),
        make_voice_call(1, 1, callid=""),
        make_voice_call(1, 1),
        make_voice_call(1, 1),
    ]
    result_df = run(quality.filter_funnel, 1, voicebot_history=calls).filter(
        "table_name = 'voicebot_history'"
    )
    assert collect_rows(result_df.drop("table_name")) == [
        (1, "loaded", 7, 0),
        (2, "bank", 6, 1),
        (3, "period", 4, 2),
        (4, "cohort", 3, 1),
        (5, "eligible", 2, 1),
    ]


def test_account_key_backfill(run):
    calls = [make_voice_call(loan_id, 1) for loan_id in (None, 1, 2, 2, 3, 9)]
    loans = [make_loan(1, "A1"), make_loan(2, "A1"), make_loan(3, "A1", bankmstid=7)]
    result_df = run(
        accounts.account_key_backfill, 1, loanmst=loans, voicebot_history=calls
    )
    assert values(result_df, "loanmstid", "disbursementid", "link_status") == [
        (None, None, "no_loan_id"),
        (1, None, "outside_cohort"),
        *[(2, "A1", "linked")] * 2,
        (3, None, "outside_cohort"),
        (9, None, "unknown_loan"),
    ]


def test_allocated_loans(run):
    loans = [
        make_loan(1, "A1"),
        make_loan(2, "A1", isactive=False),
        make_loan(3, "A1", bankmstid=7),
        make_loan(4, "A2"),
        make_loan(5, None),
    ]
    uploads = [
        make_upload("A1"),
        make_upload("A1"),
        make_upload("A2", inserted_date=MAY_20),
        make_upload(None),
    ]
    assert values(
        run(accounts.allocated_loans, rawfile=uploads, loanmst=loans), "loanmstid"
    ) == [1, 2]


def test_branch_scorecard(run):
    due_amounts = {"overdueamount": Decimal(100), "emiamount": Decimal(40)}
    uploads = [
        make_upload("A1", branchcode="01", loanclassification="X", **due_amounts),
        make_upload("A2", branchcode="01", **due_amounts),
        make_upload("A3", **due_amounts),
        make_upload("A4", mobileno="0", **due_amounts),
    ]
    calls = [make_voice_call(1, 1), make_voice_call(2, 2, **UNANSWERED)]
    payment_rows = [make_payment(1, "A1", "40"), make_payment(2, "A2", "39")]
    result_df = run(
        accounts.branch_scorecard,
        4,
        rawfile=uploads,
        voicebot_history=calls,
        payments=payment_rows,
    )
    assert collect_rows(result_df) == [
        ("branch", None, None, 1, 0, 0, 100, 0, 0, None),
        ("branch", "01", None, 2, 2, 1, 200, 79, 40, 0.5),
        ("branch_pool", None, None, 1, 0, 0, 100, 0, 0, None),
        ("branch_pool", "01", None, 1, 1, 0, 100, 39, 0, 0),
        ("branch_pool", "01", "X", 1, 1, 1, 100, 40, 40, 1),
        ("total", None, None, 3, 2, 1, 300, 79, 40, 0.5),
    ]


def test_branch_worklist(run):
    uploads = [
        make_upload(f"A{loan_id}", branchcode="01", overdueamount=Decimal(5))
        for loan_id in range(1, 22)
    ]
    uploads += [
        make_upload(f"A{loan_id}", overdueamount=Decimal(25 - loan_id))
        for loan_id in range(22, 26)
    ]
    calls = [make_voice_call(22, 1), *[make_voice_call(23, 2, **UNANSWERED)] * 2]
    payment_rows = [make_payment(23, "A23", "0"), make_payment(24, "A24", "1")]
    result_df = run(
        accounts.branch_worklist,
        25,
        rawfile=uploads,
        voicebot_history=calls,
        payments=payment_rows,
    )
    lexicographic_loan_ids = [1, *range(10, 20), 2, 20, 21, *range(3, 9)]
    assert collect_rows(result_df) == [
        (None, 1, "A23", 23, 2, 2),
        *(
            ("01", rank, f"A{loan_id}", loan_id, 5, 0)
            for rank, loan_id in enumerate(lexicographic_loan_ids, start=1)
        ),
    ]


def test_allocation_history(run):
    pool_by_day = {1: None, 2: None, 3: "X", 4: None}
    live_rows = [
        make_upload(
            "A1", inserted_date=june_datetime(day_of_month), loanclassification=pool
        )
        for day_of_month, pool in pool_by_day.items()
    ] * 2
    backup_rows = [
        make_upload("A1", inserted_date=june_datetime(2), loanclassification="Y"),
        make_upload("A1", inserted_date=None),
    ]
    result_df = run(
        accounts.allocation_history, rawfile=live_rows, rawfile_backup=backup_rows
    )
    assert values(
        result_df,
        "version_no",
        "loanclassification",
        "valid_from",
        "valid_to",
        "uploads",
    ) == [
        (1, None, june_datetime(1), june_datetime(3), 2),
        (2, "X", june_datetime(3), june_datetime(4), 1),
        (3, None, june_datetime(4), None, 1),
    ]


def test_live_backup_reconciliation(run):
    live_rows = [
        make_upload(None),
        make_upload(None),
        make_upload("A"),
        make_upload("B"),
        make_upload("B", customername="x"),
    ]
    backup_rows = [make_upload(None), make_upload("a"), make_upload("B")]
    result_df = run(
        accounts.live_backup_reconciliation,
        rawfile=live_rows,
        rawfile_backup=backup_rows,
    )
    assert values(
        result_df, "disbursementid", "live_rows", "backup_rows", "verdict"
    ) == [
        (None, 2, 1, "same"),
        ("A", 1, 0, "live_only"),
        ("B", 2, 1, "different"),
        ("a", 0, 1, "backup_only"),
    ]


def test_pool_roll_rates(run):
    live_rows = [
        make_upload(
            "A",
            inserted_date=MAY_20,
            loanclassification="X",
            totaloutstanding=Decimal(9),
        ),
        make_upload("A", loanclassification="Y"),
        make_upload("A", inserted_date=june_datetime(2)),
        make_upload("B", inserted_date=MAY_20, loanclassification="X"),
        make_upload("B", inserted_date=JULY_1, loanclassification="Z"),
    ]
    result_df = run(
        accounts.pool_roll_rates,
        rawfile=live_rows,
        rawfile_backup=[make_upload("A", loanclassification="W")],
    )
    assert collect_rows(result_df.drop("bankmstid")) == [
        (date(2026, 5, 1), "X", None, 1, 0, 0.5),
        (date(2026, 5, 1), "X", "Y", 1, 9, 0.5),
        (day(1), "Y", None, 1, 0, 1),
        (JULY_1.date(), "Z", None, 1, 0, 1),
    ]


def test_cumulative_collections(run):
    payment_rows = [
        make_payment(1, "A", "5", collecteddate=MAY_20),
        make_payment(2, "B", "-3", collecteddate=june_datetime(1)),
        make_payment(None, "B", "4", collecteddate=june_datetime(1)),
        *[make_payment(1, "A", "10", collecteddate=june_datetime(3))] * 2,
    ]
    result_rows = collect_rows(
        run(payments.cumulative_collections, payments=payment_rows).drop("bankmstid")
    )
    assert len(result_rows) == 61
    assert result_rows[30:35] == [
        (date(2026, 5, 31), 0, 5, 1),
        (day(1), 1, 1, 0),
        (day(2), 0, 1, 0),
        (day(3), 20, 21, 1),
        (day(4), 0, 21, 1),
    ]


def test_promise_fulfilment(run):
    promise_timestamps = (
        june_datetime(9),
        june_datetime(10, 0),
        june_datetime(12),
        june_datetime(12),
        None,
    )
    promises = [
        make_response(1, "Pending", promisedatetime=timestamp)
        for timestamp in promise_timestamps
    ]
    payment_rows = [
        make_payment(1, "A", "5", collecteddate=june_datetime(10, 23)),
        make_payment(1, "A", "-5", collecteddate=june_datetime(12, 23)),
        make_payment(1, "A", "1", collecteddate=june_datetime(11), collectedamt=None),
        make_payment(1, "A", "9", collecteddate=june_datetime(13, 0)),
    ]
    result_df = run(
        payments.promise_fulfilment, responses=promises, payments=payment_rows
    )
    assert values(
        result_df, "promisedatetime", "payment_rows", "paid_amount", "verdict"
    ) == [
        (june_datetime(9), 0, 0, "backdated"),
        (june_datetime(10, 0), 1, 5, "kept"),
        (june_datetime(12), 3, 0, "unpaid"),
    ]


def test_report_changes(run):
    uploads = [make_upload(f"A{loan_id}") for loan_id in (1, 2, 3)]
    uploads += [
        make_upload("A3", inserted_date=june_datetime(16), mobileno="0"),
        make_upload("A4", inserted_date=june_datetime(16, 0)),
    ]
    result_df = run(
        reports.report_changes,
        4,
        rawfile=uploads,
        voicebot_history=[make_voice_call(1, 1, createddate=june_datetime(15, 23, 59))],
        payments=[make_payment(2, "A2", "0", collecteddate=june_datetime(20))],
    )
    assert collect_rows(result_df) == [
        ("A2", "changed", None, None, "", "", 0, 0, None, 0),
        ("A3", "removed", None, None, "", None, 0, None, None, None),
        ("A4", "added", None, None, None, "", None, 0, None, None),
    ]


def test_campaign_performance(run):
    calls = [
        make_voice_call(1, 1, callduration=1.0),
        make_voice_call(1, 1),
        make_voice_call(None, 2, **UNANSWERED),
        make_voice_call(2, None, **UNANSWERED),
    ]
    response_rows = [make_response(1, "Pending", voicebotqueueid=1, bankmstid=7)] * 2
    response_rows.append(make_response(1, "Denied", voicebotqueueid=2))
    sends = [make_chat_send(1, 1, campaignmstid=4)]
    result_df = run(
        dialling.campaign_performance,
        voicebot_history=calls,
        whatsapp_history=sends,
        responses=response_rows,
    )
    assert collect_rows(result_df) == [
        (53, "VoiceBot", None, 4, 2, 2, 1, 0.5),
        (53, "WhatsApp", 4, 1, 0, 1, 0, 0),
    ]


def test_channel_overlap(run):
    calls = [
        make_voice_call(1, 1),
        make_voice_call(1, 2, **UNANSWERED),
        make_voice_call(None, 3),
        make_voice_call(1, 4, createddate=MAY_20, **UNANSWERED),
    ]
    result_df = run(
        dialling.channel_overlap,
        voicebot_history=calls,
        whatsapp_history=[make_chat_send(2, 1)] * 2,
    )
    assert collect_rows(result_df.drop("bankmstid")) == [
        (date(2026, 5, 1), "tried", "unused", "unused", 1, 1),
        (day(1), "reached", "unused", "unused", 1, 0.5),
        (day(1), "unused", "tried", "unused", 1, 0.5),
    ]


def test_dnd_contacts(run):
    loans = [
        make_loan(1, "A", dnd=True),
        make_loan(2, "A"),
        make_loan(3, "A", bankmstid=7),
    ]
    loans += [make_loan(4, None, dnd=True), make_loan(5, None)]
    calls = [make_voice_call(loan_id, 1) for loan_id in (1, 2, 3, 5)]
    calls += [
        make_voice_call(1, 2, createddate=MAY_20, bankmstid=7, **UNANSWERED),
        make_voice_call(4, 3, createddate=None),
    ]
    assert collect_rows(
        run(dialling.dnd_contacts, loanmst=loans, voicebot_history=calls).drop(
            "channel"
        )
    ) == [
        (1, "A", True, 2, 1, MAY_20, june_datetime(10)),
        (2, "A", False, 1, 1, june_datetime(10), june_datetime(10)),
        (4, None, True, 1, 1, None, None),
    ]


def test_rolling_contact_load(run):
    just_under_24h = june_datetime(2) - timedelta(microseconds=1)
    calls = [
        *[make_voice_call(1, 1, createddate=june_datetime(1), calltried=5)] * 2,
        make_voice_call(1, 2, createddate=None),
    ]
    sends = [
        make_chat_send(1, 1, createddate=timestamp)
        for timestamp in (just_under_24h, june_datetime(2), june_datetime(8))
    ]
    assert collect_rows(
        run(
            dialling.rolling_contact_load,
            voicebot_history=calls,
            whatsapp_history=sends,
        )
    ) == [
        (1, june_datetime(1), 10, 10, 10, None),
        (1, just_under_24h, 1, 11, 11, june_datetime(1)),
        (1, june_datetime(2), 1, 2, 12, just_under_24h),
        (1, june_datetime(8), 1, 1, 3, june_datetime(2)),
    ]


def test_unreached_streaks(run):
    calls = [
        make_voice_call(
            1, 1, createddate=june_datetime(day_of_month), calltried=2, **UNANSWERED
        )
        for day_of_month in (1, 1, 5, 6, 9)
    ]
    result_df = run(
        dialling.unreached_streaks,
        voicebot_history=calls,
        blaster_history=[make_blast_call(1, 1, createddate=june_datetime(6))],
    )
    assert collect_rows(result_df) == [
        (1, day(1), day(5), 2, 6, False),
        (1, day(9), day(9), 1, 2, True),
    ]
