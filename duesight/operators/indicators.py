"""Report totals and channel statuses derived from account features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.values import flag, total
from duesight.operators.relational import with_columns
from duesight.rules.matching import Rules, prepare_text

# Call totals count dial attempts; connection totals count rows.
CONTACT_TOTALS = {
    "total_attempts": total("voice_attempts", "blast_attempts", "chat_attempts"),
    "total_connected": total(
        "voice_connected_count", "blast_connected_count", "chat_connected_count"
    ),
    "total_calls": total("voice_attempts", "blast_attempts"),
    "total_calls_connected": total("voice_connected_count", "blast_connected_count"),
    "total_ptp": total("voice_ptp_count", "chat_ptp_count"),
}

# A chat also counts as read if the customer wrote in it or responded to any message.
_CHAT_READ = """chat_date IS NOT NULL
                AND (chat_isread OR line_count IS NOT NULL OR chat_response_queue_id IS NOT NULL)"""


def with_engagement(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Add each channel's display status: connected (CN) or not (NC), and its latest disposition (DP)."""
    blast_label = """CASE WHEN blast_date IS NULL THEN ''
                          WHEN match_folded <> '' THEN coalesce(display_rule, blast_code)
                          ELSE if(blast_connected_latest, 'No Response', 'No Answer') END"""
    return with_columns(
        rules.with_winner(
            prepare_text(accounts, "blast_code"), "display_rule", "blast_display"
        ),
        voice_cn_nc="if(voice_connected_latest, 'CN', if(voice_not_connected_latest, 'NC', ''))",
        voice_cn_flag=flag("voice_connected_latest"),
        voice_latest_dp="coalesce(voice_latest_disposition, '')",
        voice_ptp_date=day_of("call_promise_time"),
        blast_cn_nc="if(blast_connected_latest, 'CN', if(NOT blast_connected_latest, 'NC', ''))",
        blast_cn_flag=flag("blast_connected_latest"),
        blast_latest_dp=blast_label,
        chat_sent_flag=flag("chat_date IS NOT NULL"),
        chat_delivered_flag=flag(f"chat_isdelivered OR {_CHAT_READ}"),
        chat_read_flag=flag(_CHAT_READ),
        chat_latest_dp="coalesce(chat_latest_disposition, '')",
    )
