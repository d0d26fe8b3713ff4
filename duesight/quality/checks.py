"""Data quality checks that fail a job before it writes invalid output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from duesight.errors import DataCheckError
from duesight.operators.relational import aggregate


def check_unique(df: DataFrame, key: str, dataset_name: str) -> int:
    """Raise if ``key`` has duplicate values, including duplicate nulls. Otherwise return the row count."""
    stats = aggregate(
        aggregate(df, [key], copies="count(*)"),
        [],
        row_count="coalesce(sum(copies), 0)",
        repeated="count_if(copies > 1)",
        example=f"min({key}) FILTER (WHERE copies > 1)",
    ).first()
    if stats.repeated:
        raise DataCheckError(
            f"{dataset_name} repeats {stats.repeated} value(s) of {key}, such as {stats.example!r}"
        )
    return stats.row_count


def check_row_count(actual: int, expected: int, dataset_name: str) -> None:
    """Raise if enrichment added or dropped rows."""
    if actual != expected:
        raise DataCheckError(
            f"{dataset_name} has {actual} rows, but {expected} went in"
        )


def key_checksum(key: str, where: str = "true") -> dict[str, str]:
    """Return row count and checksum expressions for comparing the ``key`` values of two tables."""
    checksum = f"coalesce(bit_xor(if({where}, xxhash64({key}), 0)), 0)"
    return {"rows": f"count_if({where})", "checksum": checksum}


def check_same_keys(
    df: DataFrame,
    key: str,
    actual: Mapping[str, int],
    expected: Mapping[str, int],
    dataset_name: str,
) -> None:
    """Raise if the ``key_checksum`` metrics of ``df`` differ from those of its source table.

    The source must be unique on ``key``. ``df`` is only scanned to diagnose a mismatch.
    """
    if any(actual[name] != expected[name] for name in key_checksum(key)):
        check_unique(df, key, dataset_name)
        check_row_count(actual["rows"], expected["rows"], dataset_name)
        raise DataCheckError(f"{dataset_name} has other values of {key} than went in")
