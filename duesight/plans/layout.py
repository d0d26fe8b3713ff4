"""The columns of the collections report: their order, types and business headings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from duesight.operators.timeline import day_heading
from duesight.request import Period

_TEXT = StringType()
_FLAG = IntegerType()
_COUNT = LongType()
_SECONDS = DoubleType()
_DAY = DateType()
_MONEY = DecimalType(18, 2)
_MONEY_TOTAL = DecimalType(28, 2)


class ReportColumn(NamedTuple):
    name: str
    kind: DataType
    heading: str


# The columns before the day columns, with the headings used by collection teams.
_LEADING_COLUMNS = (
    ("disbursementid", _TEXT, "Account Number"),
    ("customername", _TEXT, "Customer Name"),
    ("customerid", _TEXT, "Customer Number"),
    ("mobileno", _TEXT, "Primary Mobile Number"),
    ("branchname", _TEXT, "Branch Name"),
    ("branchcode", _TEXT, "Branch Code"),
    ("loanclassification", _TEXT, "Pool Type"),
    ("loan_status", _TEXT, "Loan Status"),
    ("dnd", _TEXT, "DND"),
    ("overdueamount", _MONEY, "Default Amt"),
    ("emiamount", _MONEY, "EMI Amount"),
    ("totaloutstanding", _MONEY, "Total Outstanding"),
    ("total_attempts", _COUNT, "Total VoiceBot+WhatsApp+Blaster"),
    ("total_connected", _COUNT, "Total Connected VoiceBot+WhatsApp+Blaster"),
    ("total_calls", _COUNT, "Total Calls"),
    ("total_calls_connected", _COUNT, "Total Calls Connected"),
    ("attempted", _FLAG, "Unique Total Attempt"),
    ("any_connected", _FLAG, "Unique Total Connect"),
    ("voice_connected", _FLAG, "VoiceBot Connected in this month"),
    ("blast_connected", _FLAG, "Connected in Blaster in this month"),
    ("chat_connected", _FLAG, "Connected in WhatsApp in this month"),
    ("total_ptp", _COUNT, "Total PTP"),
    ("last_connected_date", _DAY, "Last Connected Date (MTD)"),
    ("last_connected_channel", _TEXT, "Last Connected Channel (MTD)"),
    ("last_call_duration", _SECONDS, "Last Connected Voice Call Duration (Seconds)"),
    ("max_call_duration", _SECONDS, "Max Connected Voice Call Duration (Seconds)"),
    ("best_disposition", _TEXT, "Best Disposition (MTD)"),
    ("ptp_type", _TEXT, "PTP Type"),
    ("best_category", _TEXT, "Best Disposition Category (MTD)"),
    ("best_channel", _TEXT, "Best Disposition Channel (MTD)"),
    ("best_date", _DAY, "Best Disposition Date (MTD)"),
    ("best_ptp_date", _DAY, "Best Disposition MTD PTP Date"),
    ("best_source_text", _TEXT, "Best VoiceBot Source ExtraColumn1"),
    ("latest_disposition", _TEXT, "Latest Disposition (MTD)"),
    ("latest_category", _TEXT, "Latest Disposition Category (MTD)"),
    ("latest_channel", _TEXT, "Latest Disposition Channel (MTD)"),
    ("latest_date", _DAY, "Latest Disposition Date (MTD)"),
    ("calling_date", _DAY, "Calling Date"),
    ("voice_date", _DAY, "VoiceBot Calling Date"),
    ("voice_attempts", _COUNT, "VoiceBot Call Attempts (MTD)"),
    ("voice_connected_count", _COUNT, "VoiceBot Call Connected Count (MTD)"),
    ("voice_cn_nc", _TEXT, "VoiceBot CN/NC"),
    ("voice_cn_flag", _FLAG, "VoiceBot CN_Flag"),
    ("voice_latest_dp", _TEXT, "VoiceBot Latest DP"),
    ("prior_disposition", _TEXT, "LM Dispo."),
    ("voice_ptp_date", _DAY, "PTP Date (From VoiceBot)"),
    ("blast_date", _DAY, "Blaster Calling Date"),
    ("blast_attempts", _COUNT, "Blaster Call Attempts (MTD)"),
    ("blast_connected_count", _COUNT, "Blaster Call Connected Count (MTD)"),
    ("blast_cn_nc", _TEXT, "Blaster CN/NC"),
    ("blast_cn_flag", _FLAG, "Blaster CN_Flag"),
    ("blast_latest_dp", _TEXT, "Blaster Latest DP"),
    ("chat_date", _DAY, "WhatsApp SMS sent date"),
    ("chat_attempts", _COUNT, "WhatsApp Attempts (MTD)"),
    ("chat_delivered_count", _COUNT, "WhatsApp Delivered Count (MTD)"),
    ("chat_read_count", _COUNT, "WhatsApp Read Count (MTD)"),
    ("chat_connected_count", _COUNT, "WhatsApp Connected Count (MTD)"),
    ("chat_sent_flag", _FLAG, "WA Sent"),
    ("chat_delivered_flag", _FLAG, "WA Delivered"),
    ("chat_read_flag", _FLAG, "WA Read"),
    ("chat_latest_dp", _TEXT, "DP Code (WhatsApp)"),
    ("chat_ptp_date", _DAY, "PTP Date (From WhatsApp)"),
    ("all_messages", _TEXT, "All WhatsApp Messages"),
    ("last_collected_amount", _MONEY, "Last Collected Amount"),
    ("last_collection_date", _DAY, "Last Collection Date"),
    ("total_collected", _MONEY_TOTAL, "Total Collection Amt"),
)
# The columns after the day columns.
_TRAILING_COLUMNS = (
    ("collection_ge_emi", _MONEY_TOTAL, "Collection >=1 EMI"),
    ("resolve_pos", _MONEY, "Resolve POS"),
)


def report_columns(period: Period) -> list[ReportColumn]:
    """Return all report columns in order, including one per day of the period, oldest first."""
    day_columns = [(day_heading(day), _TEXT, day_heading(day)) for day in period.days]
    return [
        ReportColumn(*column)
        for column in (*_LEADING_COLUMNS, *day_columns, *_TRAILING_COLUMNS)
    ]


def report_schema(period: Period, headings: bool = False) -> StructType:
    """Return the report schema, using business headings as field names if ``headings`` is true."""
    return StructType(
        [
            StructField(column.heading if headings else column.name, column.kind)
            for column in report_columns(period)
        ]
    )
