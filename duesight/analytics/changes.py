"""Account-level differences between two report runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duesight.operators.relational import project

COMPARE_COLUMNS = (
    "loanclassification",
    "best_disposition",
    "total_attempts",
    "total_collected",
)


def diff_reports(
    old: DataFrame, new: DataFrame, columns: Sequence[str] = COMPARE_COLUMNS
) -> DataFrame:
    """Return the accounts that were added, removed, or changed in any of ``columns``."""
    struct_expr = f"struct({', '.join(columns)})"
    joined = project(old, "disbursementid", old=struct_expr).join(
        project(new, "disbursementid", new=struct_expr), "disbursementid", "full"
    )
    return project(
        joined.filter("NOT (old <=> new)"),
        "disbursementid",
        change_type="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
        **{
            f"{side}_{column}": f"{side}.{column}"
            for column in columns
            for side in ("old", "new")
        },
    )
