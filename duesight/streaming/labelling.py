"""Classify streaming contact attempts with the same expressions as the batch report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duesight.errors import MissingTableError
from duesight.operators.attempts import VOICE, Channel, attempts
from duesight.operators.dispositions import classify
from duesight.operators.lanes import KeySalting
from duesight.plans.scope import Scope
from duesight.session import checkpoint
from duesight.sources.tables import create_empty_df, build_scope_filter
from duesight.streaming.runner import start_checkpointed_query


def classify_stream(log: DataFrame, channel: Channel, scope: Scope) -> DataFrame:
    """Filter a channel's log stream to the scope's bank and period, and classify its attempts."""
    in_scope_df = log.filter(
        build_scope_filter(channel.table, scope.request.bank, scope.period)
    )
    return classify(attempts(in_scope_df, channel), channel, scope.vocabulary)


class LabelledCalls:
    """Appends the cohort's classified voice calls to a table, exactly once per call.

    The cohort and vocabulary of ``scope`` are read once and never refreshed. A small cohort is broadcast
    to avoid a shuffle. A large one is joined with ``KeySalting``, using the hot loan keys found in the
    scope's historical call log, if there is one.
    """

    def __init__(self, scope: Scope, folder: str) -> None:
        self.scope = scope
        self.folder = folder
        self.cohort = checkpoint(scope.cohort.select("loanmstid"))

    def start(self, voice_log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on the call log."""
        calls_df = classify_stream(voice_log, VOICE, self.scope)
        labelled_df = self._of_cohort(calls_df).selectExpr(
            "loanmstid",
            "queue_id AS voicebotqueueid",
            "createddate",
            "attempt_date AS call_date",
            "source_text",
            "connected_flag",
            "disposition",
            "rank_val",
            "category",
            "is_ptp_source",
        )
        writer = labelled_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return start_checkpointed_query(
            voice_log.sparkSession, writer, self.folder, every
        )

    def read(self) -> DataFrame:
        return self.scope.sources.spark.read.parquet(f"{self.folder}/table")

    def _of_cohort(self, calls_df: DataFrame) -> DataFrame:
        if self.scope.cohort_is_small:
            return calls_df.join(
                self.cohort.hint("broadcast"), "loanmstid", "left_semi"
            )
        # A streaming plan is fixed before any data arrives, so estimate skew from historical calls.
        try:
            history_df = self.scope.log(VOICE)
        except MissingTableError:
            history_df = create_empty_df(calls_df.sparkSession, VOICE.table)
        return KeySalting.of(history_df, "loanmstid").among(calls_df, self.cohort)
