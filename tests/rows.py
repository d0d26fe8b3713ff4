"""Factories for synthetic source rows, with typical values as defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from duesight.rules.standard import build_standard_tables
from duesight.sources.schemas import SETTLEMENT_DEALS, SOURCE_TABLES, TableSpec
from duesight.sources.tables import FrameSources
from tests.awkward_data import to_arrow_table


def june_datetime(day: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2026, 6, day, hour, minute)


def make_upload(account_id: str, **values) -> dict:
    defaults = {
        "mobileno": "9000000000",
        "bankmstid": 53,
        "inserted_date": june_datetime(1),
    }
    return {"disbursementid": account_id, **defaults, **values}


def make_loan(number: int, account_id: str, **values) -> dict:
    return {
        "loanmstid": number,
        "disbursementid": account_id,
        "bankmstid": 53,
        "isactive": True,
        **values,
    }


def make_voice_call(
    number: int, queue_id: int | None, text: str | None = None, **values
) -> dict:
    defaults = {
        "calltried": 1,
        "callid": "c",
        "callduration": 90.0,
        "recording": "rec.wav",
    }
    return {
        **_make_contact_fields(number),
        "voicebotqueueid": queue_id,
        "extracolumn1": text,
        **defaults,
        **values,
    }


def make_chat_send(
    number: int, queue_id: int | None, text: str | None = None, **values
) -> dict:
    return {
        **_make_contact_fields(number),
        "whatsappqueueid": queue_id,
        "extracolumn2": text,
        "issent": True,
        **values,
    }


def make_blast_call(
    number: int, queue_id: int | None, text: str | None = None, **values
) -> dict:
    defaults = {"calltried": 1, "callconnected": True, "callduration": 90.0}
    return {
        **_make_contact_fields(number),
        "blasterqueueid": queue_id,
        "extracolumn1": text,
        **defaults,
        **values,
    }


def make_response(number: int, status: str, **values) -> dict:
    return {
        "loanmstid": number,
        "bankmstid": 53,
        "status": status,
        "responsedatetime": june_datetime(10),
        **values,
    }


def make_chat_message(
    number: int, timestamp: datetime, content: str | None = "hello", **values
) -> dict:
    return {"loanmstid": number, "messagedate": timestamp, "content": content, **values}


def make_payment(number: int, account_id: str, amount: str, **values) -> dict:
    defaults = {
        "bankmstid": 53,
        "collecteddate": june_datetime(10),
        "collectedamt": Decimal(amount),
    }
    return {"loanmstid": number, "disbursementid": account_id, **defaults, **values}


def make_deal(number: int, deal_id: int, **values) -> dict:
    return {
        "dealid": deal_id,
        "loanmstid": number,
        "bankmstid": 53,
        "agreeddate": june_datetime(10),
        **values,
    }


def _make_contact_fields(number: int) -> dict:
    return {"loanmstid": number, "bankmstid": 53, "createddate": june_datetime(10)}


def make_df(
    spark: SparkSession, table: TableSpec, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def sources(
    spark: SparkSession, accounts: int = 0, **tables: list[dict]
) -> FrameSources:
    """Build sources from the given rows and standard rule tables. By default, loans 1 to ``accounts`` map to A1, A2, ..."""
    loan_ids = range(1, accounts + 1)
    tables.setdefault("rawfile", [make_upload(f"A{loan_id}") for loan_id in loan_ids])
    tables.setdefault(
        "loanmst", [make_loan(loan_id, f"A{loan_id}") for loan_id in loan_ids]
    )
    frames = {
        table.name: make_df(spark, table, tables.get(table.name, []))
        for table in SOURCE_TABLES
    }
    if SETTLEMENT_DEALS.name in tables:
        frames[SETTLEMENT_DEALS.name] = make_df(
            spark, SETTLEMENT_DEALS, tables[SETTLEMENT_DEALS.name]
        )
    return FrameSources(spark, {**frames, **build_standard_tables(spark)})


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
