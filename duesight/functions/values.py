"""SQL expression helpers for literals, flags and null handling."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import date, datetime

MONEY_TOTAL_TYPE = "DECIMAL(28,2)"

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _()/.,:|+-]*")


def literal(value: str | int | float | date) -> str:
    """Render a SQL literal. Hex-encode text with special characters so parser settings can't alter it."""
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def constant(value: list | dict, sql_type: str) -> str:
    """Render nested lists and dicts as a ``sql_type`` expression that Spark constant-folds."""
    return f"from_json({literal(json.dumps(value))}, '{sql_type}', map('mode', 'FAILFAST'))"


def one_of(value: str, choices: Iterable[str | int | date]) -> str:
    """Build an IN predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def flag(condition: str) -> str:
    """Convert a condition to 1 if true, or 0 if false or null."""
    return f"if({condition}, 1, 0)"


def total(*counts: str) -> str:
    """Sum counts row-wise, treating null as 0."""
    return "(" + " + ".join(f"coalesce({count}, 0)" for count in counts) + ")"


def money_sum(amount: str) -> str:
    """Build an aggregate that sums monetary amounts, returning 0 if all are null."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE})"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and dashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"
