"""Small synthetic test tables with many ties, nulls, duplicates and edge-case strings.

Values are sampled from small domains so that every tie-breaking and null-handling rule is
exercised. Names, phone numbers and chat messages are fictitious.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duesight.sources import schemas

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t",
    ":",
    " ::",
    "PTP",
    "ptp:",
    " PTP :",
    "PTP - Date",
    "PTP - x",
    "PTP - WhatsApp",
    "PTP (later)",
    "Pay Later",
    "pay later:",
    "Pending",
    "Denied",
    "denied",
    "Refused to pay",
    "settlement",
    "Settlement promise",
    "token promise",
    "08_Switched-Off",
    "switched off:",
    "12 34busy",
    "BUSY line busy",
    "call failed",
    "Congestion",
    "No Answer",
    "no answer\n",
    "Other",
    "chase",
    "it's ${x} \\n 100%_",
    'say "no", then\r\nleave',
    "ಮಳೆ",
    "😀",
    "～",
    "café",
    "x" * 3000 + " promise",
)
_KEYWORDS = (
    "",
    "PTP",
    "PROMISE",
    "SETTLEMENT",
    "TOKEN",
    "DENIED",
    "SWITCHEDOFF",
    "34BUSY",
    "PENDING",
    "CAFÉ",
    "Pending",
    "Other",
    "IT'S ${X} \\N",
    "%",
    "_",
    ".",
    "PAY LATER",
    "ptp:",
    "No Response",
)
_LABELS = (
    "PTP",
    "PTP",
    "PTP:",
    " ptp ",
    "PTP - Date",
    "PTP Date",
    "PTP - Token Amount",
    "PTP - WhatsApp",
    "PTP (later)",
    "PTP Whatsapp - Free Text",
    "Denied",
    "DENIED",
    "Refused to pay",
    "Already Paid",
    "No Answer",
    "NO ANSWER",
    "No Response",
    "Other",
    "chase",
    "Pay Later",
    "",
    " ",
    "it's",
    "CAFÉ",
)
_RULE_SETS = (
    "voice_connected",
    "voice_unconnected",
    "chat",
    "blast_connected",
    "blast_unconnected",
    "call_code",
    "call_category",
    "carrier",
    "prior_voice",
    "blast_display",
    "unused",
)
_STATUSES = (
    None,
    "",
    "Terminated",
    "Already Paid",
    "Claim_Expired",
    "Denied",
    "Denied ",
    "Pending",
    "Pending",
    "Pending",
    "pending",
    "Fulfilled",
    "Broken",
    "Partially Paid",
    "Needs Review",
)
_DAYS = (
    "2026-03-29",
    "2026-04-30",
    "2026-05-01",
    "2026-05-31",
    "2026-06-01",
    "2026-06-08",
    "2026-06-15",
    "2026-06-15",
    "2026-06-16",
    "2026-06-17",
    "2026-06-30",
    "2026-06-30",
    "2026-07-01",
)
_OFFSETS = (
    timedelta(0),
    timedelta(hours=2),
    timedelta(hours=2, minutes=30),
    timedelta(hours=3, microseconds=1),
    timedelta(days=1, microseconds=-1),
)
_DURATIONS = (
    None,
    0.0,
    0.5,
    15.0,
    15.5,
    59.0,
    60.0,
    200.0,
    -3.0,
    float("nan"),
    float("inf"),
)
_AMOUNTS = (
    None,
    *map(Decimal, ("0", "-20.50", "400", "600", "1000", "9999999999999999.99")),
)
_FLAGS = (None, True, False)


def generate_edge_case_tables(
    seed: int, num_loans: int = 120
) -> dict[str, list[tuple]]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    accounts = [
        None,
        "",
        " A1",
        "a1",
        "😀",
        "～",
        *(f"A{n}" for n in range(num_loans * 2 // 3)),
    ]
    timestamps = [
        datetime.fromisoformat(day) + offset for day in _DAYS for offset in _OFFSETS
    ]
    loan_ids = [-(2**63), -1, 0, 2**63 - 1, *range(1, num_loans)]
    timestamps_by_loan = {loan_id: rng.sample(timestamps, 4) for loan_id in loan_ids}

    def pick_bank_id() -> int | None:
        return choice([53] * 10 + [7, None])

    def pick_loan_id() -> int | None:
        return choice([None, 10**12, 1, 1, 1, *rng.sample(loan_ids, 20)])

    def pick_timestamp(loan_id: int | None = None) -> datetime | None:
        return (
            None
            if rng.random() < 0.03
            else choice(
                timestamps
                if loan_id == 1
                else timestamps_by_loan.get(loan_id, timestamps)
            )
        )

    def pick_queue_id(loan_id: int | None) -> int | None:
        base_id = (loan_id or 0) % 1000 * 2
        return choice(
            [
                None,
                base_id,
                base_id,
                base_id,
                base_id + 1,
                base_id + 1,
                rng.randrange(-5, num_loans * 2),
            ]
        )

    def pick_note() -> str | None:
        return choice([None, "", "a", "b", "will pay soon"])

    def make_upload_row() -> tuple:
        phone = choice(
            [
                None,
                "0",
                " 0",
                "nan",
                "NaN",
                "",
                *(f"9{rng.randrange(900)}" for _ in range(9)),
            ]
        )
        customer = choice(
            [None, " ", f"C{rng.randrange(900)}", f"　C{rng.randrange(900)}"]
        )
        return (
            choice(accounts),
            choice([None, "A", ' A,"B"\n']),
            customer,
            phone,
            pick_note(),
            choice([None, "007", "7"]),
            pick_bank_id(),
            choice([None, "1-30", "31-60"]),
            choice(_AMOUNTS),
            choice(_AMOUNTS),
            choice(_AMOUNTS),
            choice([pick_timestamp(), timestamps[30], timestamps[52]]),
        )

    def make_voicebot_row(loan_id: int | None) -> tuple:
        return (
            loan_id,
            pick_queue_id(loan_id),
            pick_bank_id(),
            choice([None, 2, 2, 7]),
            pick_timestamp(loan_id),
            choice([None, -1, 0, 1, 1, 3, 2**31 - 1]),
            choice([None, "", " ", "c", "c", "c"]),
            choice(_DURATIONS),
            choice([None, "", "-", "é", "rec"]),
            choice([None, choice(EDGE_CASE_TEXTS), choice(EDGE_CASE_TEXTS)]),
            choice(EDGE_CASE_TEXTS),
            pick_note(),
            pick_note(),
        )

    def make_whatsapp_row(loan_id: int | None) -> tuple:
        return (
            loan_id,
            pick_queue_id(loan_id),
            pick_bank_id(),
            choice([None, 1283, 1283, 9]),
            pick_timestamp(loan_id),
            choice([*_FLAGS, True, True, True]),
            choice(_FLAGS),
            choice(_FLAGS),
            choice([None, choice(EDGE_CASE_TEXTS)]),
            pick_note(),
        )

    def make_blaster_row(loan_id: int | None) -> tuple:
        return (
            loan_id,
            pick_queue_id(loan_id),
            pick_bank_id(),
            pick_timestamp(loan_id),
            choice([None, 0, 1, 1, 2]),
            choice(_FLAGS),
            choice(_DURATIONS),
            pick_note(),
            choice(EDGE_CASE_TEXTS),
            pick_note(),
        )

    def make_response_row(loan_id: int | None) -> tuple:
        queue_ids = (
            choice([None, pick_queue_id(loan_id), pick_queue_id(loan_id)]),
            choice([None, None, pick_queue_id(loan_id)]),
        )
        return (
            loan_id,
            pick_bank_id(),
            *queue_ids,
            choice(_STATUSES),
            choice([None, pick_timestamp(), pick_timestamp()]),
            pick_timestamp(loan_id),
        )

    def make_message_row(loan_id: int | None) -> tuple:
        return (
            loan_id,
            pick_timestamp(loan_id),
            choice([None, "System", "system", "System ", ""]),
            choice(EDGE_CASE_TEXTS),
        )

    def make_payment_row(loan_id: int | None) -> tuple:
        return (
            loan_id,
            choice(accounts),
            pick_bank_id(),
            pick_timestamp(loan_id),
            choice(_AMOUNTS),
        )

    def make_rule_row(rule_id: int) -> tuple:
        match_type = choice(
            ["contains", "contains", "equals", "code", "exact", "regex"]
        )
        keyword = choice(_KEYWORDS[1:] if match_type == "contains" else _KEYWORDS)
        extra_keyword = choice([None] * 5 + ["PROMISE", ""])
        duration_limit = choice([None] * 6 + [1.0, 15.5, 60.0])
        return (
            rule_id,
            choice(_RULE_SETS),
            match_type,
            keyword,
            extra_keyword,
            duration_limit,
            choice(_LABELS),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def generate_events(row_factory, rows_per_loan: int) -> list[tuple]:
        return add_duplicates(
            [row_factory(pick_loan_id()) for _ in range(num_loans * rows_per_loan)]
        )

    ranks = [1.0, 1.0, 5.9, 9.0, 999.0, 1000.0]
    categories = ["Positive", "Negative", ""]
    # Accounts in a single branch that have no rows in any event table.
    uncontacted_accounts = [(10**6 + n, f"U{n}") for n in range(25)]
    uncontacted_uploads = [
        (
            account,
            None,
            None,
            account,
            None,
            "007",
            53,
            None,
            Decimal(n % 7),
            None,
            None,
            timestamps[30],
        )
        for n, account in uncontacted_accounts
    ]
    uncontacted_loans = [
        (n, account, 53, True, None) for n, account in uncontacted_accounts
    ]
    loans_with_events = [
        (n, choice(accounts), pick_bank_id(), choice(_FLAGS), choice(_FLAGS))
        for n in loan_ids
    ]
    return {
        "rawfile": add_duplicates(
            [make_upload_row() for _ in range(num_loans * 4)] + uncontacted_uploads
        ),
        "rawfile_backup": add_duplicates(
            [make_upload_row() for _ in range(num_loans * 2)]
        ),
        "loanmst": loans_with_events + uncontacted_loans,
        "voicebot_history": generate_events(make_voicebot_row, 40),
        "whatsapp_history": generate_events(make_whatsapp_row, 20),
        "blaster_history": generate_events(make_blaster_row, 20),
        "responses": generate_events(make_response_row, 6),
        "whatsapp_messages": generate_events(make_message_row, 4),
        "payments": generate_events(make_payment_row, 5),
        "disposition_rules": [
            make_rule_row(n) for n in rng.sample(range(-50, 500), 150)
        ],
        "disposition_aliases": [
            (n, choice(_LABELS), choice(_LABELS), choice(_LABELS))
            for n in rng.sample(range(99), 8)
        ],
        "disposition_ranking": [
            (n, choice(_LABELS), choice(ranks), choice(categories))
            for n in rng.sample(range(99), 22)
        ],
        "settlement_deals": [
            (
                n,
                pick_loan_id(),
                pick_bank_id(),
                pick_timestamp(),
                choice([None, pick_timestamp()]),
                choice([None, None, pick_timestamp()]),
                choice(_AMOUNTS),
            )
            for n in range(num_loans)
        ],
    }


def to_arrow_table(
    table_spec: schemas.TableSpec, rows: Iterable[tuple | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples in column order, or mappings that may omit null columns."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table_spec.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_spec.schema))


def write_tables(
    output_dir: Path, tables: Mapping[str, Iterable[tuple | Mapping]]
) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_spec in schemas.ALL_TABLES:
        pq.write_table(
            to_arrow_table(table_spec, tables.get(table_spec.name, [])),
            output_dir / f"{table_spec.name}.parquet",
        )
    return str(output_dir)
