"""Define the three contact channels and normalise their logs to a common schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.ordering import desc_time_key
from duesight.functions.terms import HAS_RECORDING
from duesight.functions.values import literal
from duesight.operators.relational import project, union_by_name
from duesight.sources.schemas import (
    BLAST_CALLS,
    CHAT_SENDS_WITH_REPLIES,
    VOICE_CALLS,
    TableSpec,
)
from duesight.sources.tables import Sources


@dataclass(frozen=True, eq=False)
class Channel:
    """Source table and column mapping for a contact channel's log."""

    name: str
    # Channel priority, used as a tie-breaker.
    number: int
    # Column name prefix in per-loan tables.
    prefix: str
    table: TableSpec
    queue_column: str
    # SQL predicate selecting the log rows that are contact attempts.
    is_attempt: str
    # The rule sets for connected and for unconnected attempts.
    rule_sets: tuple[str, str]
    # SQL expressions for the common columns, followed by any channel-specific columns.
    columns: Mapping[str, str]

    @property
    def rows(self) -> str:
        """SQL predicate selecting this channel's rows from a unioned log."""
        return f"(channel_no = {self.number})"


VOICE = Channel(
    name="VoiceBot",
    number=1,
    prefix="voice",
    table=VOICE_CALLS,
    queue_column="voicebotqueueid",
    is_attempt="calltried > 0 AND callid <> ''",
    rule_sets=("voice_connected", "voice_unconnected"),
    columns={
        "tries": "CAST(calltried AS BIGINT)",
        "connected": HAS_RECORDING,
        "duration": "callduration",
        "outcome_text": f"coalesce(extracolumn1, if({HAS_RECORDING}, deposition, NULL))",
        "source_text": "extracolumn1",
        "campaignmstid": "campaignmstid",
        "reason": "extracolumn2",
        "conclusion": "conclusion",
        "recording": "recording",
    },
)

CHAT = Channel(
    name="WhatsApp",
    number=2,
    prefix="chat",
    table=CHAT_SENDS_WITH_REPLIES,
    queue_column="whatsappqueueid",
    is_attempt="issent = true",
    rule_sets=("chat", "chat"),
    columns={
        "tries": "1L",
        "connected": "coalesce(isread OR received_after_send, false)",
        "duration": "CAST(NULL AS DOUBLE)",
        "outcome_text": "extracolumn2",
        "source_text": "CAST(NULL AS STRING)",
        "campaignmstid": "campaignmstid",
        "reason": "extracolumn3",
        "isread": "isread",
        "isdelivered": "isdelivered",
        "replied": "coalesce(received_after_send, false)",
    },
)

BLAST = Channel(
    name="Blaster",
    number=3,
    prefix="blast",
    table=BLAST_CALLS,
    queue_column="blasterqueueid",
    is_attempt="calltried > 0",
    rule_sets=("blast_connected", "blast_unconnected"),
    columns={
        "tries": "CAST(calltried AS BIGINT)",
        "connected": "coalesce(callconnected, false)",
        "duration": "callduration",
        "outcome_text": "extracolumn1",
        "source_text": "extracolumn1",
        "conclusion": "conclusion",
    },
)

# Sorts the latest attempt first. Stored as a column so that all aggregates share one computation.
LATEST_ATTEMPT_ORDER = "age"

CHANNELS = (VOICE, CHAT, BLAST)
CALL_CHANNELS = (VOICE, BLAST)


def channel_name(number_expr: str) -> str:
    """Build a SQL expression that maps a channel number to its name."""
    branches = " ".join(f"WHEN {c.number} THEN {literal(c.name)}" for c in CHANNELS)
    return f"CASE {number_expr} {branches} END"


def normalise_contact_log(log_df: DataFrame, channel: Channel) -> DataFrame:
    """Map every row of a channel's log to the common schema and add an ``is_attempt`` flag."""
    return project(
        log_df,
        "loanmstid",
        "bankmstid",
        "createddate",
        channel=literal(channel.name),
        channel_no=literal(channel.number),
        queue_id=channel.queue_column,
        attempt_date=day_of("createddate"),
        age=desc_time_key("createddate"),
        is_attempt=f"({channel.is_attempt})",
        **channel.columns,
    )


def attempts(log_df: DataFrame, channel: Channel) -> DataFrame:
    """Filter a channel's log to contact attempts and map them to the common schema."""
    return normalise_contact_log(log_df.filter(channel.is_attempt), channel)


def read_attempts(
    sources: Sources, channels: Iterable[Channel] = CHANNELS
) -> DataFrame:
    """Read and union the attempts on ``channels`` across all banks and dates."""
    return union_by_name(
        attempts(sources.read(channel.table), channel) for channel in channels
    )
