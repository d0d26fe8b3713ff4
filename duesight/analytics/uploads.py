"""Upload history analytics: account versions, live/archive reconciliation and pool roll rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import month_of
from duesight.functions.ordering import first_by
from duesight.functions.values import money_sum
from duesight.operators.accounts import SNAPSHOT_ORDER
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    first_per_key,
    project,
)
from duesight.operators.sequences import SkewAwareWindow, find_hot_keys
from duesight.sources.schemas import LIVE_UPLOADS

ACCOUNT_KEY = ["bankmstid", "disbursementid"]
# A change in any of these columns starts a new version of an account.
TRACKED_COLUMNS = ["loanclassification", "branchcode", "mobileno"]


def build_account_versions(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's pool, branch and phone number."""
    valid_uploads = uploads.filter(all_not_null(*ACCOUNT_KEY, "inserted_date"))
    window = SkewAwareWindow(
        ACCOUNT_KEY, "inserted_date", find_hot_keys(valid_uploads, ACCOUNT_KEY)
    )
    states = aggregate(
        valid_uploads,
        [*ACCOUNT_KEY, "inserted_date"],
        upload=first_by(["archived"], TRACKED_COLUMNS),
    )
    states = with_columns(
        states,
        state=f"struct({', '.join(f'upload.{name}' for name in TRACKED_COLUMNS)})",
    )

    with_previous = window.before(
        states.drop("upload"), previous=("max", "struct(inserted_date, state)")
    )
    # A version's upload count is the uploads remaining at its start minus those remaining at the next version's.
    with_counts = window.after(with_previous, later_uploads=("sum", "1"))
    version_starts = with_counts.filter("NOT (state <=> previous.state)")
    numbered_versions = window.before(version_starts, earlier_versions=("sum", "1"))
    versions = window.after(
        numbered_versions, next=("min", "struct(inserted_date, later_uploads)")
    )
    return project(
        versions,
        *ACCOUNT_KEY,
        version_no="CAST(earlier_versions + 1 AS INT)",
        **{name: f"state.{name}" for name in TRACKED_COLUMNS},
        valid_from="inserted_date",
        valid_to="next.inserted_date",
        uploads="later_uploads - coalesce(next.later_uploads, -1)",
    )


def reconcile_uploads(uploads: DataFrame) -> DataFrame:
    """Compare live and archived rows for each account and upload time."""
    row_counts = aggregate(
        uploads,
        list(LIVE_UPLOADS.columns),
        live="count_if(NOT archived)",
        backup="count_if(archived)",
    )
    return aggregate(
        row_counts,
        [*ACCOUNT_KEY, "inserted_date"],
        live_rows="sum(live)",
        backup_rows="sum(backup)",
        verdict="""CASE WHEN sum(backup) = 0 THEN 'live_only'
                        WHEN sum(live) = 0 THEN 'backup_only'
                        WHEN bool_and(live > 0 AND backup > 0) THEN 'same'
                        ELSE 'different' END""",
    )


def compute_pool_roll_rates(uploads: DataFrame) -> DataFrame:
    """Compute monthly roll rates between pools. ``to_pool`` is null for accounts with no pool the next month."""
    valid_uploads = uploads.filter(
        all_not_null(*ACCOUNT_KEY, "inserted_date", "loanclassification")
    )
    monthly_snapshots = first_per_key(
        with_columns(valid_uploads, month_start=month_of("inserted_date")),
        [*ACCOUNT_KEY, "month_start"],
        SNAPSHOT_ORDER,
        ["loanclassification", "totaloutstanding"],
    )
    window = f"OVER (PARTITION BY {', '.join(ACCOUNT_KEY)} ORDER BY month_start)"
    transitions = with_columns(
        monthly_snapshots,
        to_pool=f"""if(lead(month_start) {window} = add_months(month_start, 1),
                       lead(loanclassification) {window}, NULL)""",
    )
    transition_totals = aggregate(
        transitions,
        ["bankmstid", "month_start", "loanclassification AS from_pool", "to_pool"],
        accounts="count(*)",
        outstanding=money_sum("totaloutstanding"),
    )
    pool_size = "sum(accounts) OVER (PARTITION BY bankmstid, month_start, from_pool)"
    return with_columns(transition_totals, roll_rate=f"accounts / {pool_size}")
