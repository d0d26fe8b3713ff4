"""Sessionization of customer chat messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesight.functions.dates import time_slice
from duesight.operators.chats import customer_lines
from duesight.operators.relational import aggregate, with_columns, union_by_name
from duesight.sources.store import UpsertTable
from duesight.streaming.runner import for_each_batch

SESSION_GAP_MINUTES = 30


class ChatSessions:
    """Group each loan's messages into sessions, splitting on gaps longer than ``gap_minutes``.

    A late-arriving message is added to its session and may merge two existing sessions. Open and
    closed sessions are stored the same way.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
    ) -> None:
        self.folder = base_dir
        self.gap_minutes = gap_minutes
        key_columns = ["loanmstid", "session_start"]
        self.table = UpsertTable(
            spark, f"{base_dir}/table", key_columns, dated_by="session_end"
        )

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over chat messages."""
        return for_each_batch(
            customer_lines(messages_df), self._store, self.folder, every
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, load_id: str) -> None:
        # Messages in the same gap-sized time slice always share a session. Pre-aggregating each
        # slice into one span leaves only a few dozen rows per day to sort, even for a hot loan.
        spans_df = aggregate(
            batch_df,
            ["loanmstid", f"{time_slice('messagedate', self.gap_minutes)} AS slice"],
            session_start="min(messagedate)",
            session_end="max(messagedate)",
            line_count="count(*)",
        )
        if self.table.commits() and (
            min_event_time := batch_df.selectExpr("min(messagedate)").first()[0]
        ):
            lookback_start = min_event_time - timedelta(minutes=self.gap_minutes)
            spans_df = union_by_name(
                [
                    spans_df,
                    self.table.read(
                        batch_df.select("loanmstid").distinct(), lookback_start
                    ),
                ]
            )
        self.table.upsert(
            self._changes(spans_df), load_id, removed="line_count IS NULL"
        )

    def _changes(self, spans_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus a tombstone for each stored session merged away.

        Stored sessions are the spans with a null ``slice``.
        """
        ordered_window = (
            "PARTITION BY loanmstid ORDER BY session_start, slice NULLS FIRST ROWS"
        )
        prev_max_end = f"max(session_end) OVER ({ordered_window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        gap = f"INTERVAL '{self.gap_minutes}' MINUTE"
        flagged_df = with_columns(
            spans_df, opens=f"coalesce(session_start > {prev_max_end} + {gap}, true)"
        )
        sessionized_df = with_columns(
            flagged_df,
            session=f"count_if(opens) OVER ({ordered_window} UNBOUNDED PRECEDING)",
        )
        over_session = "OVER (PARTITION BY loanmstid, session)"
        merged_df = with_columns(
            sessionized_df,
            touched=f"count(slice) {over_session} > 0",
            session_end=f"if(opens, max(session_end) {over_session}, NULL)",
            line_count=f"if(opens, sum(line_count) {over_session}, NULL)",
        )
        changes_df = merged_df.filter("touched AND (opens OR slice IS NULL)")
        return changes_df.select(
            "loanmstid", "session_start", "session_end", "line_count"
        )
