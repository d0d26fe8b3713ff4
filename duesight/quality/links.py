"""Referential integrity audits to find responses and payments that would credit the wrong customer.

Each audited row gets a ``fault`` (its first failed check, or null if it is valid) and a
``proposed_loanmstid`` when the other tables yield exactly one candidate loan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from duesight.operators.relational import aggregate, with_columns, lookup_join, project

AUDIT_COLUMNS = ("fault", "proposed_loanmstid")

_LOAN_FAULTS = """WHEN loan IS NULL THEN 'no_loan'
                  WHEN (bankmstid = loan.bankmstid) IS NOT TRUE THEN 'other_bank'"""


def audit_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Check each payment's bank and account against its loan. Candidates are the loans on its account."""
    account_keys = ["bankmstid", "disbursementid"]
    candidates_df = aggregate(
        loans, account_keys, proposed_loanmstid="if(count(*) = 1, min(loanmstid), NULL)"
    )
    fault_expr = f"""CASE {_LOAN_FAULTS}
                     WHEN (disbursementid = loan.disbursementid) IS NOT TRUE THEN 'other_account' END"""
    audited_df = with_columns(_with_loan(payments, loans), fault=fault_expr)
    return lookup_join(audited_df, candidates_df, account_keys).select(
        *payments.columns, *AUDIT_COLUMNS
    )


def audit_responses(
    responses: DataFrame, loans: DataFrame, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each response against its loan and against ``logs``, which is keyed by queue id column.

    Candidates are the loans contacted under the response's queue ids. The candidate is unique when
    the minimum and maximum loan ids are equal, so the ids never need to be collected into an array.
    """
    df = _with_loan(responses, loans)
    for queue_col, log_df in logs.items():
        bounds_expr = "named_struct('low', min(loanmstid), 'high', max(loanmstid))"
        pairs_df = with_columns(
            log_df.select(queue_col, "loanmstid").distinct(),
            **{f"{queue_col}_is_own": "true"},
        )
        df = lookup_join(
            df,
            aggregate(log_df, [queue_col], **{f"{queue_col}_loans": bounds_expr}),
            [queue_col],
        )
        df = lookup_join(df, pairs_df, [queue_col, "loanmstid"])

    def any_queue_unmatched(suffix: str) -> str:
        return " OR ".join(
            f"({queue_col} IS NOT NULL AND {queue_col}_{suffix} IS NULL)"
            for queue_col in logs
        )

    min_loan_id = (
        f"least(NULL, {', '.join(f'{queue_col}_loans.low' for queue_col in logs)})"
    )
    max_loan_id = (
        f"greatest(NULL, {', '.join(f'{queue_col}_loans.high' for queue_col in logs)})"
    )
    return project(
        df,
        *responses.columns,
        fault=f"""CASE {_LOAN_FAULTS}
                       WHEN coalesce({', '.join(logs)}) IS NULL THEN 'no_queue_id'
                       WHEN {any_queue_unmatched('loans')} THEN 'unknown_queue_id'
                       WHEN {any_queue_unmatched('is_own')} THEN 'other_loan' END""",
        proposed_loanmstid=f"if({min_loan_id} = {max_loan_id}, {min_loan_id}, NULL)",
    )


def _with_loan(df: DataFrame, loans: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        project(loans, "loanmstid", loan="struct(bankmstid, disbursementid)"),
        ["loanmstid"],
    )
