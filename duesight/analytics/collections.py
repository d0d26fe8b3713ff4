"""Collection curves, promise-to-pay fulfilment and payment attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of, month_of
from duesight.functions.terms import IS_PROMISE
from duesight.functions.values import MONEY_TOTAL_TYPE, money_sum
from duesight.operators.attempts import channel_name
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
    union_by_name,
)
from duesight.operators.sequences import last_at_or_before


def compute_collection_curves(payments: DataFrame) -> DataFrame:
    """Compute daily collections, month-to-date collections and month-to-date paying loans per bank.

    The result has a row for every day of each month in which the bank has payments.
    """
    dated_payments = with_columns(
        payments.filter(all_not_null("bankmstid", "collecteddate")),
        month_start=month_of("collecteddate"),
        day=day_of("collecteddate"),
    )
    # Count each loan once per month, on the date of its first payment.
    first_payment_dates = aggregate(
        dated_payments.filter("collectedamt > 0 AND loanmstid IS NOT NULL"),
        ["bankmstid", "month_start", "loanmstid"],
        day="min(day)",
    )
    daily_totals = aggregate(
        union_by_name([dated_payments.drop("loanmstid"), first_payment_dates]),
        ["bankmstid", "month_start", "day"],
        figures=f"struct({money_sum('collectedamt')} AS collected, count(loanmstid) AS new_loans)",
    )
    per_month = aggregate(
        daily_totals,
        ["bankmstid", "month_start"],
        by_day="map_from_entries(collect_list(struct(day, figures)))",
    )
    date_spine = with_columns(
        per_month, pay_date="explode(sequence(month_start, last_day(month_start)))"
    )
    mtd_window = "OVER (PARTITION BY bankmstid, month_start ORDER BY pay_date)"
    return project(
        with_columns(date_spine, figures="try_element_at(by_day, pay_date)").drop(
            "by_day"
        ),
        "bankmstid",
        "pay_date",
        collected="coalesce(figures.collected, 0)",
        collected_to_date=f"CAST(coalesce(sum(figures.collected) {mtd_window}, 0) AS {MONEY_TOTAL_TYPE})",
        paying_loans_to_date=f"coalesce(sum(figures.new_loans) {mtd_window}, 0)",
    )


def compute_promise_fulfilment(responses: DataFrame, payments: DataFrame) -> DataFrame:
    """Evaluate each distinct promise to pay against payments from its response date through its due date."""
    promise_key = ["loanmstid", "responsedatetime", "promisedatetime"]
    promises = (
        responses.filter(f"{IS_PROMISE} AND {all_not_null(*promise_key)}")
        .select(*promise_key)
        .distinct()
    )
    daily_totals = aggregate(
        payments.filter(all_not_null("loanmstid", "collecteddate")),
        ["loanmstid", f"{day_of('collecteddate')} AS day"],
        payments="count(*)",
        amount=money_sum("collectedamt"),
    )
    # Each ledger has one entry per payment date, so the array stays bounded even for hot keys.
    ledgers = aggregate(
        daily_totals,
        ["loanmstid"],
        ledger="collect_list(struct(day, payments, amount))",
    )
    response_date = day_of("responsedatetime")
    due_date = day_of("promisedatetime")
    promise_payments = with_columns(
        lookup_join(promises, ledgers, ["loanmstid"]),
        ledger=f"filter(ledger, entry -> entry.day BETWEEN {response_date} AND {due_date})",
    )
    zero = f"CAST(0 AS {MONEY_TOTAL_TYPE})"
    paid_expr = f"aggregate(ledger.amount, {zero}, (sum, amount) -> CAST(sum + amount AS {MONEY_TOTAL_TYPE}))"
    totals = project(
        promise_payments,
        *promise_key,
        payment_rows="coalesce(aggregate(ledger.payments, 0L, (sum, count) -> sum + count), 0)",
        paid_amount=f"coalesce({paid_expr}, {zero})",
    )
    status_expr = f"CASE WHEN {due_date} < {response_date} THEN 'backdated' WHEN paid_amount > 0 THEN 'kept' ELSE 'unpaid' END"
    return with_columns(totals, verdict=status_expr)


def attribute_payments(payments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attribute each payment to the loan's latest connected attempt at or before it, if any."""
    connected_attempts = project(
        attempts.filter("connected"),
        "loanmstid",
        "createddate",
        precedence="-channel_no",
        queue_id="queue_id",
    )
    return project(
        last_at_or_before(
            payments,
            "collecteddate",
            connected_attempts,
            "createddate",
            key="loanmstid",
        ),
        *payments.columns,
        channel=channel_name("-event.precedence"),
        queue_id="event.queue_id",
        contact_time="event.createddate",
    )
