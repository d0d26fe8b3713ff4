"""Balance reconciliation and recovery curves from account uploads and payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesight.functions.dates import day_of
from duesight.functions.values import literal, money_sum
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    first_per_key,
    project,
    union_by_name,
)
from duesight.operators.sequences import SkewAwareWindow, find_hot_keys

_ACCOUNT_KEY = ["bankmstid", "disbursementid"]


def reconcile_balances(uploads: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the balance change not explained by payments between each account's consecutive uploads.

    ``uploads`` comes from ``union_uploads``. Balances with the same timestamp are deduplicated by
    preferring live rows, then the lowest balance. Each interval covers payments in
    ``(from_time, to_time]``. Its totals are the difference of two running totals, which avoids
    joining each payment to all of the account's intervals.
    """
    balances = project(
        uploads,
        *_ACCOUNT_KEY,
        "archived",
        time="inserted_date",
        balance="totaloutstanding",
    )
    receipts = project(payments, *_ACCOUNT_KEY, "collectedamt", time="collecteddate")
    events = union_by_name([balances.filter("balance IS NOT NULL"), receipts]).filter(
        all_not_null(*_ACCOUNT_KEY, "time")
    )
    per_timestamp = aggregate(
        events,
        [*_ACCOUNT_KEY, "time"],
        stated="coalesce(min(balance) FILTER (WHERE NOT archived), min(balance))",
        bookings="count_if(balance IS NULL)",
        amount=money_sum("collectedamt"),
    )
    window = SkewAwareWindow(_ACCOUNT_KEY, "time", find_hot_keys(events, _ACCOUNT_KEY))
    cumulative = window.before(
        per_timestamp,
        earlier_bookings=("sum", "bookings"),
        earlier_amount=("sum", "amount"),
    )
    snapshots = project(
        cumulative.filter("stated IS NOT NULL"),
        *_ACCOUNT_KEY,
        "time",
        "stated",
        bookings="earlier_bookings + bookings",
        amount="earlier_amount + amount",
    )
    intervals = window.before(
        snapshots, opening=("max", "struct(time, stated, bookings, amount)")
    )
    changes = project(
        intervals.filter("opening IS NOT NULL"),
        *_ACCOUNT_KEY,
        from_time="opening.time",
        to_time="time",
        opening_balance="opening.stated",
        closing_balance="stated",
        payment_rows="bookings - opening.bookings",
        collected="CAST(amount - opening.amount AS DECIMAL(28, 2))",
        unexplained="CAST(stated - opening.stated + amount - opening.amount AS DECIMAL(28, 2))",
    )
    status_expr = """CASE WHEN unexplained = 0 THEN 'balanced'
                      WHEN unexplained > 0 THEN 'too_high' ELSE 'too_low' END"""
    return with_columns(changes, verdict=status_expr)


def recovery_curves(uploads: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier share of unpaid accounts by days since entry, per bank and pool.

    An account's entry date and pool come from its earliest upload. Accounts with no positive payment
    from entry through ``as_of`` are right-censored: they are at risk only for the days observed.
    """
    cutoff = literal(as_of)
    observed = uploads.filter(
        f"{all_not_null(*_ACCOUNT_KEY)} AND {day_of('inserted_date')} <= {cutoff}"
    )
    first_uploads = first_per_key(
        with_columns(
            observed, entry_day=day_of("inserted_date"), pool="loanclassification"
        ),
        _ACCOUNT_KEY,
        ["inserted_date", "archived"],
        ["entry_day", "pool"],
    )
    # Each account's set has at most one element per calendar day, regardless of payment volume.
    payment_dates = aggregate(
        payments.filter(f"collectedamt > 0 AND {day_of('collecteddate')} <= {cutoff}"),
        _ACCOUNT_KEY,
        pay_days=f"collect_set({day_of('collecteddate')})",
    )
    accounts = with_columns(
        first_uploads.join(payment_dates, _ACCOUNT_KEY, "left"),
        first_paid="array_min(filter(pay_days, paid_on -> paid_on >= entry_day))",
    )
    daily_counts = aggregate(
        accounts,
        [
            "bankmstid",
            "pool",
            f"datediff(coalesce(first_paid, {cutoff}), entry_day) AS day_no",
        ],
        paid="count(first_paid)",
        censored="count_if(first_paid IS NULL)",
    )
    pool_window = Window.partitionBy("bankmstid", "pool")
    at_risk = F.sum(F.expr("paid + censored")).over(
        pool_window.orderBy(F.desc("day_no"))
    )
    unpaid_share = F.product(F.expr("1 - paid / at_risk")).over(
        pool_window.orderBy("day_no")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        "bankmstid",
        "pool",
        "day_no",
        "at_risk",
        "paid",
        "censored",
        unpaid_share.alias("unpaid_share"),
    )
