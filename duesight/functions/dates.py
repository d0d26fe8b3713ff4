"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def day_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def hour_of(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"(CAST({day_of(timestamp)} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def elapsed(timestamp: str) -> str:
    """Return the interval since 0001-01-01, which is never negative."""
    return f"({timestamp} - {_ORIGIN})"


def time_slice(timestamp: str, minutes: int) -> str:
    """Return the index of the time slice, ``minutes`` wide, that contains the timestamp."""
    return f"({elapsed(timestamp)} div INTERVAL '{minutes}' MINUTE)"
