"""Branch scorecards and worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.values import money_sum
from duesight.operators.payments import RESOLUTION
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)

WORKLIST_LENGTH = 20


def branch_scorecard(accounts: DataFrame, connections: DataFrame) -> DataFrame:
    """Roll up account, contact and payment metrics per branch and pool, per branch, and overall."""
    joined = accounts.join(connections, "loanmstid", "left")
    count_exprs = {
        "accounts": "count(*)",
        "attempted_accounts": "count(attempted)",
        "connected_accounts": "count_if(any_connected = 1)",
    }
    amount_exprs = {
        "overdue_total": "overdueamount",
        "collected_total": "total_collected",
        "resolved_total": RESOLUTION["resolve_pos"],
    }
    pool_totals = aggregate(
        joined,
        ["branchcode AS branch", "loanclassification AS pool"],
        **count_exprs,
        **{name: money_sum(amount) for name, amount in amount_exprs.items()},
    )
    # Derive subtotals from the small pool-level aggregate; a rollup would triple the account rows.
    grains = pool_totals.selectExpr(
        "*",
        """stack(3, 'branch_pool', branch, pool, 'branch', branch, NULL, 'total', NULL, NULL)
           AS (grain, branchcode, loanclassification)""",
    )
    totals = aggregate(
        grains,
        ["grain", "branchcode", "loanclassification"],
        **{name: f"sum({name})" for name in count_exprs},
        **{name: money_sum(name) for name in amount_exprs},
    )
    return with_columns(
        totals, reach_rate="try_divide(connected_accounts, attempted_accounts)"
    )


def build_branch_worklist(
    accounts: DataFrame,
    attempts: DataFrame,
    payments: DataFrame,
    limit: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Return each branch's largest contactable overdue accounts with no connected attempt or payment."""
    events = union_by_name(
        [
            project(attempts, "loanmstid", "channel_no", engaged="connected"),
            project(payments.filter("collectedamt > 0"), "loanmstid", engaged="true"),
        ]
    )
    engagement = aggregate(
        events,
        ["loanmstid"],
        attempt_rows="count(channel_no)",
        engaged="bool_or(engaged)",
    )
    candidates = (
        accounts.filter("loan_status = 'Active' AND dnd_flag = 0 AND overdueamount > 0")
        .join(engagement, "loanmstid", "left")
        .filter("engaged IS NOT TRUE")
    )
    # Spark applies the limit in every task before the shuffle, so a large branch is not a bottleneck.
    rank_expr = "row_number() OVER (PARTITION BY branchcode ORDER BY overdueamount DESC, disbursementid)"
    return candidates.selectExpr(
        "branchcode",
        f"{rank_expr} AS list_no",
        "disbursementid",
        "loanmstid",
        "overdueamount",
        "coalesce(attempt_rows, 0) AS attempt_rows",
    ).filter(f"list_no <= {limit}")
