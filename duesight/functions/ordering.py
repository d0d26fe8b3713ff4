"""Aggregate expressions that select the first row of each group.

The first row is the minimum of a struct of sort keys. Unlike a window function, this supports
map-side aggregation, so a skewed key shuffles only one row per task, and any number of these
aggregates can run in the same pass as ordinary sums and counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from duesight.functions.dates import elapsed


def lowest(value: str) -> str:
    """Build an ascending sort key with nulls last."""
    return f"isnull({value}), {value}"


def desc_int_key(int_expr: str, *, nulls_first: bool = False) -> str:
    """Build a descending sort key for an integer, with nulls last by default."""
    return f"~{int_expr}" if nulls_first else f"isnull({int_expr}), ~{int_expr}"


def desc_time_key(time_expr: str) -> str:
    """Build a descending sort key for a non-null timestamp."""
    return f"-{elapsed(time_expr)}"


def desc_date_key(date_expr: str) -> str:
    """Build a descending sort key for a non-null date."""
    return f"-unix_date({date_expr})"


def true_first_key(condition: str) -> str:
    """Build a sort key that puts matching rows first. The condition must never be null."""
    return f"NOT ({condition})"


def first_by(
    sort_keys: Iterable[str], columns: Iterable[str], where: str | None = None
) -> str:
    """Aggregate to a struct with ``columns`` of the first row by ``sort_keys``, or null if none.

    Ties are broken by ``columns`` in the order listed, ascending with nulls last, so the result is
    deterministic regardless of input order or partitioning.
    """
    row = f"struct({', '.join([*sort_keys, *(lowest(column) for column in columns)])})"
    return f"min({row})" if where is None else f"min(if({where}, {row}, NULL))"
