"""Streaming aggregations, each persisted to a table with one current row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesight.functions.dates import hour_of, month_of
from duesight.functions.values import money_sum
from duesight.operators.attempts import VOICE, Channel, attempts
from duesight.operators.outcomes import BEST_OUTCOME
from duesight.operators.payments import LAST_AMOUNT
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    union_by_name,
    summarise,
)
from duesight.plans.scope import Scope
from duesight.session import checkpoint
from duesight.sources.store import UpsertTable
from duesight.streaming.labelling import classify_stream
from duesight.streaming.runner import for_each_batch, replay_batch


class RunningAggregate:
    """Base class for stateful aggregations that upsert their updated rows after each micro-batch."""

    KEYS: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/table", self.KEYS)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, updates_df: DataFrame, load_id: str) -> None:
        if self.table.has_load(load_id):
            replay_batch(updates_df)
        else:
            self.table.upsert(self._rows_to_store(updates_df), load_id)

    def _rows_to_store(self, updates_df: DataFrame) -> DataFrame:
        return updates_df


class BestOutcomes(RunningAggregate):
    """Tracks the best period-to-date outcome for each loan in the cohort.

    The cohort and vocabulary of ``scope`` are read once and never refreshed.
    """

    KEYS = ("loanmstid",)

    def __init__(self, scope: Scope, folder: str) -> None:
        super().__init__(scope.sources.spark, folder)
        self.scope = scope
        self.cohort = checkpoint(scope.cohort.select("loanmstid"))

    def start(
        self, logs: Mapping[Channel, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        classified_df = union_by_name(
            classify_stream(log, channel, self.scope) for channel, log in logs.items()
        )
        return for_each_batch(
            summarise(classified_df, BEST_OUTCOME), self._store, self.folder, every
        )

    def _rows_to_store(self, updates_df: DataFrame) -> DataFrame:
        # Join the cohort after aggregating to avoid skew from hot loan keys. A join may skip
        # partitions, and therefore their state commits, so materialise the full batch first.
        return checkpoint(updates_df).join(self.cohort, "loanmstid", "left_semi")


class HourlyDiallerStats(RunningAggregate):
    """Tracks dial volume, connect rate and talk time per bank, campaign and hour."""

    KEYS = ("bankmstid", "campaignmstid", "hour_start")

    def start(self, voice_log: DataFrame, every: str | None = None) -> StreamingQuery:
        calls_df = attempts(voice_log.filter("createddate IS NOT NULL"), VOICE)
        hourly_df = aggregate(
            with_columns(calls_df, hour_start=hour_of("createddate")),
            self.KEYS,
            attempts="count(*)",
            tries="sum(tries)",
            connected_rows="count_if(connected)",
            talk_seconds="coalesce(sum(if(connected, duration, NULL)), 0)",
        )
        stats_df = with_columns(hourly_df, connect_rate="connected_rows / attempts")
        return for_each_batch(stats_df, self._store, self.folder, every)


class PaymentTotals:
    """Tracks the total collected and the latest payment per account and month.

    The key space grows every month, so batches are merged into the table instead of the state store.
    """

    KEYS = ("bankmstid", "disbursementid", "month_start")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(
            spark, f"{folder}/table", self.KEYS, dated_by="month_start"
        )

    def start(self, payments: DataFrame, every: str | None = None) -> StreamingQuery:
        valid_df = payments.filter(
            all_not_null("bankmstid", "disbursementid", "collecteddate")
        )
        increments_df = with_columns(
            valid_df,
            month_start=month_of("collecteddate"),
            payment_rows="1",
            total_collected="collectedamt",
        )
        return for_each_batch(
            increments_df,
            partial(self.table.merge, fold=self._added_up),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        column_renames = {
            "collecteddate": "last_payment_time",
            "collectedamt": "last_collected_amount",
        }
        return self.table.read().withColumnsRenamed(column_renames)

    def _added_up(self, totals: DataFrame) -> DataFrame:
        return aggregate(
            totals,
            self.KEYS,
            payment_rows="sum(payment_rows)",
            total_collected=money_sum("total_collected"),
            collecteddate="max(collecteddate)",
            collectedamt=LAST_AMOUNT,
        )
