"""Core report metrics for every bank and month, in a table that is refreshed incrementally by month."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duesight.functions.dates import month_of
from duesight.functions.values import money_sum
from duesight.operators.accounts import get_current_loans
from duesight.operators.attempts import CHANNELS, CHAT, attempts
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    project,
    union_by_name,
)
from duesight.request import Period
from duesight.sources.publication import OutputPublisher
from duesight.sources.schemas import LIVE_UPLOADS, LOANS, PAYMENTS, TableSpec
from duesight.sources.tables import Sources

MONTHLY_SCHEMA = """bankmstid BIGINT, month_start DATE, loanmstid BIGINT, disbursementid STRING,
                     total_calls BIGINT, total_calls_connected BIGINT, chat_attempts BIGINT,
                     last_attempt_date DATE, collected DECIMAL(28,2)"""

_PARTITION_COLUMNS = ["bankmstid", "month_start"]
_LOAN_MONTH_KEYS = [*_PARTITION_COLUMNS, "loanmstid"]


def compute_monthly_metrics(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Compute metrics per bank, month and cohort loan, in one pass over the tables from ``read_table``."""
    allocations = project(
        read_table(LIVE_UPLOADS).filter(
            all_not_null("bankmstid", "disbursementid", "inserted_date")
        ),
        "bankmstid",
        "disbursementid",
        month_start=month_of("inserted_date"),
    )
    account_keys = ["bankmstid", "disbursementid"]
    months = aggregate(allocations, account_keys, months="collect_set(month_start)")
    cohorts = with_columns(
        months.join(get_current_loans(read_table(LOANS)), account_keys),
        month_start="explode(months)",
    )

    attempt_log = union_by_name(
        attempts(read_table(channel.table), channel) for channel in CHANNELS
    )
    events = union_by_name(
        [
            with_columns(attempt_log, month_start=month_of("createddate")),
            with_columns(read_table(PAYMENTS), month_start=month_of("collecteddate")),
        ]
    )
    metrics = aggregate(
        events,
        _LOAN_MONTH_KEYS,
        total_calls=f"sum(tries) FILTER (WHERE NOT {CHAT.rows})",
        total_calls_connected=f"count_if(connected AND NOT {CHAT.rows})",
        chat_attempts=f"count_if({CHAT.rows})",
        last_attempt_date="max(attempt_date)",
        collected=money_sum("collectedamt"),
    )
    return project(
        cohorts.join(metrics, _LOAN_MONTH_KEYS, "left"),
        *_LOAN_MONTH_KEYS,
        "disbursementid",
        total_calls="coalesce(total_calls, 0)",
        total_calls_connected="coalesce(total_calls_connected, 0)",
        chat_attempts="coalesce(chat_attempts, 0)",
        last_attempt_date="last_attempt_date",
        collected="coalesce(collected, 0)",
    )


class MonthlyReport:
    """``compute_monthly_metrics`` output as a plain Parquet table at ``location``, partitioned by bank and month."""

    def __init__(self, sources: Sources, path: str) -> None:
        self.sources = sources
        self._output = OutputPublisher(sources.spark, path)
        self.location = self._output.location

    def backfill(self) -> None:
        """Rebuild the table for every bank and month."""
        self._output.replace(
            compute_monthly_metrics(self.sources.read)
            .write.partitionBy(*_PARTITION_COLUMNS)
            .parquet
        )

    def refresh(self, bank: int, month: date | str) -> None:
        """Overwrite one bank's partition for the month containing the given date, reading only rows in scope."""
        period = Period.month_of(month)
        metrics = compute_monthly_metrics(
            lambda table: self.sources.read_scope(table, bank, period)
        )
        partition = f"bankmstid={bank}/month_start={period.start}"
        self._output.replace(metrics.drop(*_PARTITION_COLUMNS).write.parquet, partition)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(MONTHLY_SCHEMA)
        return (
            self.sources.spark.read.schema(schema)
            .parquet(self._output.current())
            .select(*schema.names)
        )
