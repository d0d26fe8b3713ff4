"""The next day's dialling list: accounts to call in priority order, and suppressed accounts with reasons."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.dates import day_of
from duesight.functions.ordering import first_by
from duesight.functions.terms import PROMISE_STATUSES
from duesight.functions.text import folded
from duesight.functions.values import literal, one_of
from duesight.operators.paging import add_row_numbers
from duesight.operators.relational import (
    aggregate,
    with_columns,
    lookup_join,
    project,
    summarise,
)
from duesight.operators.responses import LATEST_RESPONSES
from duesight.plans.deals import get_account_deals
from duesight.plans.scope import Scope
from duesight.session import checkpoint
from duesight.sources.publication import OutputPublisher

# Normalised mobile number values that are treated as missing.
_MISSING_PHONE_VALUES = ("", "0", "NAN")
_DIALLING_LIST_COLUMNS = ("disbursementid", "loanmstid", "mobileno", "overdueamount")


def decide_calls(scope: Scope, day: date) -> DataFrame:
    """Return every base account with its ``decision`` for ``day``: 'call', or the first suppression reason.

    If callable accounts share a phone number, only the highest-priority one is called.
    """
    accounts = (
        scope.base_accounts.join(scope.account_payments, "disbursementid", "left")
        .join(get_account_deals(scope), "disbursementid", "left")
        .join(summarise(scope.period_responses, LATEST_RESPONSES), "loanmstid", "left")
    )
    hold_reason = f"""CASE WHEN dnd_flag = 1 THEN 'dnd'
                    WHEN loan_status = 'Inactive' THEN 'inactive'
                    WHEN {one_of('phone', _MISSING_PHONE_VALUES)} THEN 'no_phone'
                    WHEN coalesce(total_collected, 0) >= overdueamount THEN 'cleared'
                    WHEN deal_status = 'active' THEN 'deal'
                    WHEN {one_of('last_response_status', PROMISE_STATUSES)}
                         AND {day_of('last_response_promise')} >= {literal(day)} THEN 'promised' END"""
    flagged = project(
        with_columns(accounts, phone=folded("mobileno")),
        *_DIALLING_LIST_COLUMNS,
        "phone",
        hold=hold_reason,
    )
    screened = checkpoint(with_columns(flagged, phone="if(hold IS NULL, phone, NULL)"))
    top_per_phone = aggregate(
        screened, ["phone"], called=first_by(["-overdueamount"], ["disbursementid"])
    )
    decision = "coalesce(hold, if(disbursementid = called.disbursementid, 'call', 'shared_phone'))"
    return project(
        lookup_join(screened, top_per_phone, ["phone"]),
        *_DIALLING_LIST_COLUMNS,
        decision=decision,
    )


class DiallingList:
    """One bank's dialling list for the day after the scope's period.

    It is stored as two Parquet tables, ``list=calls`` and ``list=held_back``, under
    ``<path>/current/bank=<bank>/day=<day>``.
    """

    def __init__(self, scope: Scope, path: str) -> None:
        self.scope = scope
        self.day = scope.period.end + timedelta(days=1)
        self._output = OutputPublisher(scope.sources.spark, path)
        self._partition = f"bank={scope.request.bank}/day={self.day}"

    @property
    def location(self) -> str:
        return f"{self._output.location}/{self._partition}"

    def publish(self) -> str:
        """Replace both tables for this bank and day together, and return their ``location``."""
        decisions = checkpoint(decide_calls(self.scope, self.day))
        calls, _ = add_row_numbers(
            decisions.filter("decision = 'call'"),
            F.desc("overdueamount"),
            "disbursementid",
        )

        def write(folder: str) -> None:
            calls.withColumnRenamed("row_no", "queue_no").write.parquet(
                f"{folder}/list=calls"
            )
            decisions.filter("decision <> 'call'").write.parquet(
                f"{folder}/list=held_back"
            )

        self._output.replace(write, self._partition)
        return self.location

    def calls(self) -> DataFrame:
        """Read the dialler feed. ``queue_no`` starts at 1, ordered by overdue amount descending, then account."""
        return self._read("calls")

    def held_back(self) -> DataFrame:
        """Read the suppressed accounts, with the suppression reason in ``decision``."""
        return self._read("held_back")

    def _read(self, list_name: str) -> DataFrame:
        folder = f"{self._output.current()}/{self._partition}"
        return self.scope.sources.spark.read.parquet(f"{folder}/list={list_name}")
