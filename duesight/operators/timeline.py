"""Daily call outcomes and activity for a reporting period."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.text import is_blank
from duesight.functions.values import MONEY_TOTAL_TYPE, literal, money_sum
from duesight.operators.attempts import CHANNELS
from duesight.operators.relational import (
    Measure,
    aggregate,
    with_columns,
    lookup_join,
    project,
    union_by_name,
    summarise,
)
from duesight.request import Period
from duesight.session import checkpoint

# Always English, regardless of locale, because the names are part of the report's schema.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def day_heading(day: date) -> str:
    """Format a day as a report column heading, such as ``01-Jun-26``."""
    return f"{day:%d}-{_MONTHS[day.month - 1]}-{day:%y}"


def is_day_heading(name: str) -> bool:
    """Return whether a column name matches the ``day_heading`` format."""
    return re.fullmatch(r"\d{1,2}-[A-Z][a-z]{2}-\d{2}", name) is not None


def day_column(day: date) -> str:
    """Return a day's column name as a valid identifier, such as ``day_01_jun_26``."""
    return "day_" + day_heading(day).replace("-", "_").lower()


# Grouping keys for ``explode_call_groups`` output: (loan id, date) or (queue id, null).
CALL_GROUP_KEYS = ("subject", "call_date")

# Aggregates ``explode_call_groups`` output. On a timestamp tie, a call without a queue id counts as the last.
# Queue id groups have null timestamps, so their last call is the one with the maximum label.
LAST_CALL = Measure(
    {
        "last_call": "max(struct(time, isnull(queue_id), queue_id, connected, label))",
        "calls": "count(*)",
    }
)
# Most queue ids have a single call, whose label is already in its day's group, so they can be dropped.
IS_DAY_OR_REDIALLED = "call_date IS NOT NULL OR calls > 1"

# Aggregates ``daily_outcomes`` into one map per loan, which is far cheaper to join than a column per day.
OUTCOMES_BY_DAY = Measure(
    rows="call_date IS NOT NULL",
    aggregates={"called_days": "collect_list(struct(call_date, disposition))"},
    outputs={"outcome_by_day": "map_from_entries(called_days)"},
)

# Derives a day's outcome from its ``LAST_CALL``, using ``queue_label`` if the queue id was redialled.
DAY_OUTCOME = """coalesce(if(last_call.queue_id IS NULL, NULL, coalesce(queue_label, last_call.label)),
                          if(last_call.connected, 'No Response', 'No Communication'))"""


def explode_call_groups(calls: DataFrame) -> DataFrame:
    """Emit each classified call keyed by loan and day, and again by queue id, so both groupings share a shuffle."""
    stack_expr = "stack(2, loanmstid, attempt_date, createddate, connected, queue_id, NULL, NULL, NULL)"
    labelled = with_columns(
        calls, label=f"if({is_blank('disposition')}, NULL, disposition)"
    )
    return labelled.selectExpr(
        "channel_no",
        "queue_id",
        "duration",
        "label",
        f"{stack_expr} AS (subject, call_date, time, connected)",
    ).filter("subject IS NOT NULL")


def calling_days(groups: DataFrame, *columns: str) -> DataFrame:
    """Select the loan-day rows of the aggregated call groups, with their ``last_call``."""
    days = groups.filter("call_date IS NOT NULL")
    return project(days, "call_date", "last_call", *columns, loanmstid="subject")


def get_queue_labels(groups: DataFrame, *columns: str) -> DataFrame:
    """Select the queue id rows of the aggregated call groups, with their maximum call label."""
    queues = groups.filter("call_date IS NULL")
    return project(queues, *columns, queue_id="subject", queue_label="last_call.label")


def daily_outcomes(calls: DataFrame) -> DataFrame:
    """Return one outcome per loan and call date: the maximum label of all calls with the last call's queue id."""
    groups = checkpoint(
        summarise(explode_call_groups(calls), LAST_CALL, keys=CALL_GROUP_KEYS).filter(
            IS_DAY_OR_REDIALLED
        )
    )
    return project(
        lookup_join(
            calling_days(groups, "last_call.queue_id"),
            get_queue_labels(groups),
            ["queue_id"],
        ),
        "loanmstid",
        "call_date",
        voicebotqueueid="queue_id",
        disposition=DAY_OUTCOME,
    )


def outcome_on(day: date) -> str:
    """Return a SQL expression for a day's outcome in ``outcome_by_day``, which is '' if there were no calls."""
    return f"coalesce(try_element_at(outcome_by_day, {literal(day)}), '')"


def build_activity_calendar(
    loans: DataFrame,
    attempts: DataFrame,
    chat_lines: DataFrame,
    payments: DataFrame,
    period: Period,
) -> DataFrame:
    """Build one row per loan and day of the period, including days without activity, with cumulative collections."""
    events = union_by_name(
        [
            project(attempts, "loanmstid", "channel_no", day="attempt_date"),
            project(chat_lines, "loanmstid", day=day_of("messagedate"), replied="true"),
            project(payments, "loanmstid", "collectedamt", day=day_of("collecteddate")),
        ]
    )
    channel_counts = {
        f"{channel.prefix}_rows": f"count_if({channel.rows})" for channel in CHANNELS
    }
    daily_metrics = aggregate(
        events,
        ["loanmstid", "day"],
        **channel_counts,
        replied="bool_or(replied)",
        collected=money_sum("collectedamt"),
    )
    metrics_struct = f"struct({', '.join(channel_counts)}, replied, collected)"
    activity_by_loan = aggregate(
        daily_metrics,
        ["loanmstid"],
        by_day=f"map_from_entries(collect_list(struct(day, {metrics_struct})))",
    )
    date_spine = with_columns(
        loans.select("loanmstid").join(activity_by_loan, "loanmstid", "left"),
        grid_date=f"explode(sequence({literal(period.start)}, {literal(period.end)}))",
    )
    calendar = project(
        with_columns(date_spine, cell="try_element_at(by_day, grid_date)"),
        "loanmstid",
        "grid_date",
        **{name: f"coalesce(cell.{name}, 0)" for name in channel_counts},
        replied="coalesce(cell.replied, false)",
        collected="coalesce(cell.collected, 0)",
    )
    running_total = "sum(collected) OVER (PARTITION BY loanmstid ORDER BY grid_date)"
    return with_columns(
        calendar, collected_to_date=f"CAST({running_total} AS {MONEY_TOTAL_TYPE})"
    )
