"""Profile the source tables before a run: nulls, duplicate keys, join fan-out and filtered rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.operators.attempts import CHANNELS, CHAT, Channel
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.plans.scope import Scope
from duesight.quality.checks import check_unique
from duesight.sources import schemas
from duesight.sources.schemas import TableSpec
from duesight.sources.tables import Sources

# Tables that enrich an account's row, joined on loan id.
PER_LOAN_TABLES = (
    schemas.VOICE_CALLS,
    schemas.CHAT_SENDS,
    schemas.BLAST_CALLS,
    schemas.RESPONSES,
    schemas.CHAT_MESSAGES,
    schemas.PAYMENTS,
)
FUNNEL_STEPS = ("loaded", "bank", "period", "cohort", "eligible")


def profile_table(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return one row per column with its null count and the table's row and distinct key counts.

    Null counts as one distinct key.
    """
    null_counts = {
        f"nulls_{i}": f"count_if({column} IS NULL)"
        for i, column in enumerate(df.columns)
    }
    totals_df = aggregate(
        aggregate(df, [key], row_count="count(*)", **null_counts),
        [],
        distinct_keys="count(*)",
        **{
            count_col: f"coalesce(sum({count_col}), 0)"
            for count_col in ["row_count", *null_counts]
        },
    )
    stack_args = ", ".join(
        f"{literal(column)}, {count_col}"
        for column, count_col in zip(df.columns, null_counts)
    )
    return totals_df.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"stack({len(null_counts)}, {stack_args}) AS (column_name, null_count)",
        "row_count",
        "distinct_keys",
        "row_count - distinct_keys AS surplus_keys",
    )


def profile_sources(
    sources: Sources, tables: Iterable[TableSpec] = schemas.SOURCE_TABLES
) -> DataFrame:
    """Profile each unfiltered table, using its first column as the key."""
    return union_by_name(
        profile_table(sources.read(table), table.name, table.key) for table in tables
    )


def find_duplicate_queue_ids(sources: Sources, strict: bool = False) -> DataFrame:
    """Find duplicate queue ids within each contact log. If ``strict``, raise on a duplicate instead.

    ``distinct_rows`` is 1 for exact duplicates and greater for redials. ``loans`` above 1 means that
    multiple loans share the id.
    """
    return union_by_name(
        _find_channel_duplicates(sources, channel, strict) for channel in CHANNELS
    )


def _find_channel_duplicates(
    sources: Sources, channel: Channel, strict: bool
) -> DataFrame:
    table = schemas.CHAT_SENDS if channel is CHAT else channel.table
    log_df = sources.read(table)
    key = channel.queue_column
    if strict:
        check_unique(log_df, key, table.name)
    per_loan_df = aggregate(
        aggregate(log_df, log_df.columns, copies="count(*)"),
        [key, "loanmstid"],
        row_count="sum(copies)",
        distinct_rows="count(*)",
    )
    per_key_df = aggregate(
        per_loan_df,
        [f"{literal(table.name)} AS table_name", f"{key} AS queue_id"],
        row_count="sum(row_count)",
        distinct_rows="sum(distinct_rows)",
        loans="count(loanmstid)",
    )
    return per_key_df.filter("row_count > 1")


def profile_join_fan_out(
    scope: Scope, tables: Iterable[TableSpec] = PER_LOAN_TABLES
) -> DataFrame:
    """Compute the fan-out of a left join from the cohort to each table, without running the join."""
    table_names = [table.name for table in tables]
    tagged_dfs = [
        project(scope.rows(table), "loanmstid", source=str(i))
        for i, table in enumerate(tables)
    ]
    match_counts_df = aggregate(
        union_by_name([*tagged_dfs, scope.cohort.select("loanmstid")]),
        ["loanmstid"],
        in_cohort="bool_or(source IS NULL)",
        **{name: f"count_if(source = {i})" for i, name in enumerate(table_names)},
    )
    table_structs = ", ".join(f"""struct({literal(name)} AS table_name,
                   count(*) AS rows_before,
                   coalesce(sum(greatest({name}, 1)), 0) AS rows_after,
                   count_if({name} = 0) AS unmatched_loans,
                   count_if({name} > 1) AS fanned_out_loans,
                   coalesce(max({name}), 0) AS max_matches)""" for name in table_names)
    totals_df = aggregate(
        match_counts_df.filter("in_cohort"), [], tables=f"array({table_structs})"
    )
    return with_columns(
        totals_df.selectExpr("inline(tables)"), passed="rows_after = rows_before"
    )


def filter_funnel(scope: Scope) -> DataFrame:
    """Count the rows remaining in each log and in the payments after each successive report filter."""
    table_filters = [
        *((channel.table, channel.is_attempt) for channel in CHANNELS),
        (schemas.PAYMENTS, "true"),
    ]
    in_bank = f"bankmstid = {literal(scope.request.bank)}"

    def evaluate_filters(
        source_id: int, table: TableSpec, is_eligible: str
    ) -> DataFrame:
        in_scope = f"{in_bank} AND {scope.period.holds(table.time)}"
        return project(
            scope.sources.read(table),
            source=str(source_id),
            # Out-of-scope rows need no loan id; nulling it lets them aggregate before the shuffle.
            loanmstid=f"if({in_scope}, loanmstid, NULL)",
            passed=f"CASE WHEN {in_scope} THEN 3 WHEN {in_bank} THEN 2 ELSE 1 END",
            eligible=f"coalesce({is_eligible}, false)",
        )

    grouped_df = aggregate(
        union_by_name(
            evaluate_filters(source_id, *entry)
            for source_id, entry in enumerate(table_filters)
        ),
        ["source", "loanmstid", "passed", "eligible"],
        size="count(*)",
    )
    funnel_df = with_columns(
        grouped_df.join(scope.cohort, "loanmstid", "left"),
        passed="if(disbursementid IS NULL, passed, if(eligible, 5, 4))",
    )
    step_structs = ", ".join(
        f"""struct({literal(table.name)} AS table_name, {step_no} AS step_no, '{step_name}' AS step_name,
                   coalesce(sum(if(source = {source_id} AND passed >= {step_no}, size, 0)), 0) AS rows_left,
                   coalesce(sum(if(source = {source_id} AND passed = {step_no - 1}, size, 0)), 0)
                       AS rows_dropped)"""
        for source_id, (table, _) in enumerate(table_filters)
        for step_no, step_name in enumerate(FUNNEL_STEPS, start=1)
    )
    return aggregate(funnel_df, [], steps=f"array({step_structs})").selectExpr(
        "inline(steps)"
    )
