"""Concurrent phone line usage by the dialler."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import hour_of
from duesight.operators.relational import aggregate, all_not_null
from duesight.operators.sequences import SkewAwareWindow
from duesight.session import checkpoint

_CHANNEL_KEY = ["bankmstid", "channel"]
_CALL_COLUMNS = [*_CHANNEL_KEY, "loanmstid", "queue_id", "createddate", "duration"]
# Cap durations at 10,000 years to avoid timestamp overflow. A capped call still ends after all others start.
_MAX_DURATION_SECONDS = 10_000 * 366 * 24 * 3600


def compute_hourly_line_load(calls: DataFrame) -> DataFrame:
    """Compute the number of calls started and peak concurrency at those starts, per bank, channel and hour.

    Durations are rounded up to whole seconds, with a minimum of one; end times are exclusive. Calls
    are deduplicated on loan, queue id, time and duration. Calls without a bank, a time or a finite,
    non-negative duration are dropped. ``peak_time`` is the earliest start with the peak concurrency.

    A sweep line avoids pairwise comparisons: each call emits +1 at its start and -1 at its end, and
    the running sum of these deltas, computed in time slices, gives the concurrency.
    """
    is_valid = f"{all_not_null('bankmstid', 'createddate')} AND duration >= 0 AND duration < double('inf')"
    distinct_calls = calls.filter(is_valid).select(_CALL_COLUMNS).distinct()
    end_time = f"createddate + INTERVAL '1' SECOND * greatest(ceil(least(duration, {_MAX_DURATION_SECONDS})), 1)"
    events = distinct_calls.selectExpr(
        *_CHANNEL_KEY, f"stack(2, createddate, 1, {end_time}, -1) AS (time, change)"
    )
    deltas = aggregate(
        events,
        [*_CHANNEL_KEY, "time"],
        change="sum(change)",
        starts="count_if(change > 0)",
    )
    concurrency = SkewAwareWindow(_CHANNEL_KEY, "time", hot="true").before(
        checkpoint(deltas), busy=("sum", "change")
    )
    return aggregate(
        concurrency.filter("starts > 0"),
        [*_CHANNEL_KEY, f"{hour_of('time')} AS hour_start"],
        calls="sum(starts)",
        peak_lines="max(busy + change)",
        peak_time="min(struct(-(busy + change), time)).time",
    )
