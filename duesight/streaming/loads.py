"""Incrementally loaded tables. Results do not depend on load order or on how rows are batched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.functions.dates import month_of
from duesight.functions.values import flag, literal
from duesight.operators.accounts import SNAPSHOT_COLUMNS, SNAPSHOT_ORDER
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    first_per_key,
    project,
)
from duesight.sources.schemas import ARCHIVED_UPLOADS, LIVE_UPLOADS
from duesight.sources.store import UpsertTable


class CurrentAccounts:
    """Tracks the latest upload per bank and account."""

    KEYS = ("bankmstid", "disbursementid")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, folder, self.KEYS)

    def apply(self, uploads: DataFrame, load_id: str) -> None:
        """Merge a load of ``union_uploads`` rows. Late-arriving older rows never overwrite newer ones."""
        valid_df = uploads.filter(all_not_null(*self.KEYS, "inserted_date"))
        self.table.merge(valid_df, load_id, self._newest)

    def read(self) -> DataFrame:
        source_table_expr = f"if(archived, {literal(ARCHIVED_UPLOADS.name)}, {literal(LIVE_UPLOADS.name)})"
        return project(
            self.table.read(), *LIVE_UPLOADS.columns, source_table=source_table_expr
        )

    def _newest(self, uploads: DataFrame) -> DataFrame:
        value_columns = [
            column for column in SNAPSHOT_COLUMNS if column not in self.KEYS
        ]
        return first_per_key(
            uploads,
            self.KEYS,
            SNAPSHOT_ORDER,
            [*value_columns, "inserted_date", "archived"],
        )


class ContactTotals:
    """Tracks attempts, tries and connections per bank, loan, month and channel."""

    KEYS = ("bankmstid", "loanmstid", "month_start", "channel")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, folder, self.KEYS, dated_by="month_start")

    def apply(self, attempts: DataFrame, load_id: str) -> None:
        """Merge a load of attempts into the monthly totals. Each ``load_id`` is applied only once."""
        increments_df = project(
            attempts.filter(all_not_null("bankmstid", "loanmstid", "createddate")),
            "bankmstid",
            "loanmstid",
            "channel",
            month_start=month_of("createddate"),
            attempt_rows="1",
            tries="tries",
            connected_rows=flag("connected"),
            last_time="createddate",
        )
        self.table.merge(increments_df, load_id, self._added_up)

    def read(self) -> DataFrame:
        return self.table.read()

    def _added_up(self, totals: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" for name in ("attempt_rows", "tries", "connected_rows")
        }
        return aggregate(totals, self.KEYS, **sum_exprs, last_time="max(last_time)")
