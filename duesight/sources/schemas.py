"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_COUNT = IntegerType()
_NUMBER = DoubleType()
_MONEY = DecimalType(18, 2)
_TEXT = StringType()
_FLAG = BooleanType()
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and metadata for an input table. The first column is its main key."""

    name: str
    columns: Mapping[str, DataType]
    # The event time column.
    time: str | None = None
    # False for tables that are not filtered by the request's period, only by bank.
    limited_by_period: bool = True
    # Columns that may be missing from a feed, in which case they are filled with nulls.
    optional: tuple[str, ...] = ()
    # Column name aliases.
    spellings: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def has_bank(self) -> bool:
        return "bankmstid" in self.columns

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


LIVE_UPLOADS = TableSpec(
    "rawfile",
    {
        "disbursementid": _TEXT,
        "customername": _TEXT,
        "customerid": _TEXT,
        "mobileno": _TEXT,
        "branchname": _TEXT,
        "branchcode": _TEXT,
        "bankmstid": _ID,
        "loanclassification": _TEXT,
        "overdueamount": _MONEY,
        "emiamount": _MONEY,
        "totaloutstanding": _MONEY,
        "inserted_date": _TIMESTAMP,
    },
    time="inserted_date",
    optional=(
        "customername",
        "customerid",
        "mobileno",
        "branchname",
        "branchcode",
        "loanclassification",
        "overdueamount",
        "emiamount",
        "totaloutstanding",
    ),
)

ARCHIVED_UPLOADS = replace(LIVE_UPLOADS, name="rawfile_backup")

LOANS = TableSpec(
    "loanmst",
    {
        "loanmstid": _ID,
        "disbursementid": _TEXT,
        "bankmstid": _ID,
        "isactive": _FLAG,
        "dnd": _FLAG,
    },
    limited_by_period=False,
)

VOICE_CALLS = TableSpec(
    "voicebot_history",
    {
        "loanmstid": _ID,
        "voicebotqueueid": _ID,
        "bankmstid": _ID,
        "campaignmstid": _ID,
        "createddate": _TIMESTAMP,
        "calltried": _COUNT,
        "callid": _TEXT,
        "callduration": _NUMBER,
        "recording": _TEXT,
        "extracolumn1": _TEXT,
        "deposition": _TEXT,
        "extracolumn2": _TEXT,
        "conclusion": _TEXT,
    },
    time="createddate",
    optional=("extracolumn2", "conclusion"),
    spellings={"deposition": "disposition"},
)

CHAT_SENDS = TableSpec(
    "whatsapp_history",
    {
        "loanmstid": _ID,
        "whatsappqueueid": _ID,
        "bankmstid": _ID,
        "campaignmstid": _ID,
        "createddate": _TIMESTAMP,
        "issent": _FLAG,
        "isdelivered": _FLAG,
        "isread": _FLAG,
        "extracolumn2": _TEXT,
        "extracolumn3": _TEXT,
    },
    time="createddate",
    optional=("extracolumn3",),
)

# The same table, plus the flag that some feeds set when the customer replied to a message.
CHAT_SENDS_WITH_REPLIES = replace(
    CHAT_SENDS,
    columns={**CHAT_SENDS.columns, "received_after_send": _FLAG},
    optional=(*CHAT_SENDS.optional, "received_after_send"),
)

BLAST_CALLS = TableSpec(
    "blaster_history",
    {
        "loanmstid": _ID,
        "blasterqueueid": _ID,
        "bankmstid": _ID,
        "createddate": _TIMESTAMP,
        "calltried": _COUNT,
        "callconnected": _FLAG,
        "callduration": _NUMBER,
        "recording": _TEXT,
        "extracolumn1": _TEXT,
        "conclusion": _TEXT,
    },
    time="createddate",
    optional=("recording", "conclusion"),
)

RESPONSES = TableSpec(
    "responses",
    {
        "loanmstid": _ID,
        "bankmstid": _ID,
        "voicebotqueueid": _ID,
        "whatsappqueueid": _ID,
        "status": _TEXT,
        "promisedatetime": _TIMESTAMP,
        "responsedatetime": _TIMESTAMP,
    },
    time="responsedatetime",
    limited_by_period=False,
)

CHAT_MESSAGES = TableSpec(
    "whatsapp_messages",
    {
        "loanmstid": _ID,
        "messagedate": _TIMESTAMP,
        "assignedto": _TEXT,
        "content": _TEXT,
    },
    time="messagedate",
)

PAYMENTS = TableSpec(
    "payments",
    {
        "loanmstid": _ID,
        "disbursementid": _TEXT,
        "bankmstid": _ID,
        "collecteddate": _TIMESTAMP,
        "collectedamt": _MONEY,
    },
    time="collecteddate",
)

SETTLEMENT_DEALS = TableSpec(
    "settlement_deals",
    {
        "dealid": _ID,
        "loanmstid": _ID,
        "bankmstid": _ID,
        "agreeddate": _TIMESTAMP,
        "validuntildate": _TIMESTAMP,
        "withdrawndate": _TIMESTAMP,
        "settlementamt": _MONEY,
    },
    time="agreeddate",
    limited_by_period=False,
)

RULES = TableSpec(
    "disposition_rules",
    {
        "rule_no": _ID,
        "rule_set": _TEXT,
        "match_kind": _TEXT,
        "keyword": _TEXT,
        "also_keyword": _TEXT,
        "shorter_than": _NUMBER,
        "disposition": _TEXT,
    },
    limited_by_period=False,
    optional=("also_keyword", "shorter_than"),
)

ALIASES = TableSpec(
    "disposition_aliases",
    {
        "alias_no": _ID,
        "raw_disposition": _TEXT,
        "normalized_disposition": _TEXT,
        "ranking_disposition": _TEXT,
    },
    limited_by_period=False,
)

RANKING = TableSpec(
    "disposition_ranking",
    {"entry_no": _ID, "disposition": _TEXT, "rank_val": _NUMBER, "category": _TEXT},
    limited_by_period=False,
)

SOURCE_TABLES = (
    LIVE_UPLOADS,
    ARCHIVED_UPLOADS,
    LOANS,
    VOICE_CALLS,
    CHAT_SENDS,
    BLAST_CALLS,
    RESPONSES,
    CHAT_MESSAGES,
    PAYMENTS,
)
VOCABULARY_TABLES = (RULES, ALIASES, RANKING)
ALL_TABLES = (*SOURCE_TABLES, SETTLEMENT_DEALS, *VOCABULARY_TABLES)
