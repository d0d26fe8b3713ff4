"""Deduplicate uploads and reconcile them with the loan master into one current row per account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import (
    first_by,
    desc_int_key,
    desc_time_key,
    true_first_key,
)
from duesight.functions.terms import HAS_USABLE_MOBILE
from duesight.functions.values import flag
from duesight.operators.relational import (
    aggregate,
    with_columns,
    lookup_join,
    project,
    union_by_name,
)
from duesight.sources.schemas import LIVE_UPLOADS

AMOUNT_COLUMNS = ("overdueamount", "emiamount", "totaloutstanding")
SNAPSHOT_COLUMNS = [
    column
    for column in LIVE_UPLOADS.columns
    if column not in ("disbursementid", "inserted_date")
]
# An account's snapshot is its latest upload. On timestamp ties, prefer live over archived uploads.
SNAPSHOT_ORDER = [desc_time_key("inserted_date"), true_first_key("NOT archived")]

# Select an account's loan by active flag (null, active, inactive), then by highest id.
_LOAN_ORDER = [
    "CASE isactive WHEN true THEN 1 WHEN false THEN 2 ELSE 0 END",
    desc_int_key("loanmstid"),
]
# Selects the same loan's id using only max aggregates, which Spark can compute without sorting.
_LOAN_ID = """coalesce(max(loanmstid) FILTER (WHERE isactive IS NULL),
                       max(loanmstid) FILTER (WHERE isactive),
                       max(loanmstid))"""


def union_uploads(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union live and archived uploads, adding an ``archived`` flag."""
    return union_by_name(
        [with_columns(live, archived="false"), with_columns(archive, archived="true")]
    )


def get_allocated_loans(loans: DataFrame, live: DataFrame) -> DataFrame:
    """Return the distinct loan records whose account has a live upload."""
    accounts = live.select("disbursementid").distinct()
    return lookup_join(loans.distinct(), accounts, ["disbursementid"], "left_semi")


def get_current_loans(loans: DataFrame) -> DataFrame:
    """Return the current ``loanmstid`` for each bank and account."""
    return aggregate(loans, ["bankmstid", "disbursementid"], loanmstid=_LOAN_ID)


def cohort(live: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the current ``loanmstid`` for each ``disbursementid`` with a live upload."""
    combined_df = union_by_name(
        [project(live, "disbursementid", uploaded="true"), loans]
    )
    accounts = aggregate(
        combined_df.filter("disbursementid IS NOT NULL"),
        ["disbursementid"],
        uploaded="bool_or(uploaded)",
        loanmstid=_LOAN_ID,
    )
    return project(
        accounts.filter("uploaded AND loanmstid IS NOT NULL"),
        "loanmstid",
        "disbursementid",
    )


def reconcile_accounts(
    live: DataFrame, archive: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return one row per uploaded account with its ``snapshot``, nullable ``loan`` and ``is_live`` flag."""
    combined_df = union_by_name([union_uploads(live, archive), loans.drop("bankmstid")])
    accounts = aggregate(
        combined_df.filter("disbursementid IS NOT NULL"),
        ["disbursementid"],
        snapshot=first_by(
            SNAPSHOT_ORDER, SNAPSHOT_COLUMNS, where="archived IS NOT NULL"
        ),
        loan=first_by(
            _LOAN_ORDER, ["loanmstid", "isactive", "dnd"], where="loanmstid IS NOT NULL"
        ),
        is_live="bool_or(NOT archived)",
        upload_rows="count(archived)",
        last_upload="max(inserted_date)",
    )
    return accounts.filter("snapshot IS NOT NULL")


def base_accounts(reconciled_df: DataFrame) -> DataFrame:
    """Return one row per account with a live upload and a loan. Null amounts default to 0."""
    return project(
        reconciled_df.filter("is_live AND loan IS NOT NULL"),
        "loan.loanmstid",
        "disbursementid",
        *(
            f"snapshot.{column}"
            for column in SNAPSHOT_COLUMNS
            if column not in AMOUNT_COLUMNS
        ),
        loan_status="if(loan.isactive, 'Active', 'Inactive')",
        dnd_flag=flag("loan.dnd"),
        **{amount: f"coalesce(snapshot.{amount}, 0)" for amount in AMOUNT_COLUMNS},
    )


def filter_contactable(accounts: DataFrame) -> DataFrame:
    """Filter to accounts with a usable mobile number. Only these appear in the report."""
    return accounts.filter(HAS_USABLE_MOBILE)


def get_excluded_accounts(reconciled_df: DataFrame) -> DataFrame:
    """Return uploaded accounts excluded from the report, each with the first matching ``reason``."""
    reason_expr = f"""CASE WHEN NOT is_live THEN 'backup_only'
                      WHEN loan IS NULL THEN 'no_loan'
                      WHEN NOT {HAS_USABLE_MOBILE} THEN 'bad_mobile' END"""
    return (
        with_columns(reconciled_df, mobileno="snapshot.mobileno")
        .selectExpr(
            "disbursementid", f"{reason_expr} AS reason", "upload_rows", "last_upload"
        )
        .filter("reason IS NOT NULL")
    )


def link_to_accounts(
    events: DataFrame, loans: DataFrame, cohort_loans: DataFrame
) -> DataFrame:
    """Look up ``disbursementid`` by loan id, adding a ``link_status`` that explains unmatched rows."""
    account_lookup = aggregate(
        union_by_name([loans.select("loanmstid"), cohort_loans]),
        ["loanmstid"],
        disbursementid="max(disbursementid)",
        link_status="if(count(disbursementid) > 0, 'linked', 'outside_cohort')",
    )
    return with_columns(
        lookup_join(events, account_lookup, ["loanmstid"]),
        link_status="coalesce(link_status, if(loanmstid IS NULL, 'no_loan_id', 'unknown_loan'))",
    )
