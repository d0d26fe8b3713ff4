"""Rolling 24-hour and 7-day contact attempt counts per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.values import total
from duesight.operators.relational import aggregate, all_not_null, with_columns, project
from duesight.operators.sequences import SLICE_MINUTES, SkewAwareWindow, find_hot_keys

# Trailing window lengths, in whole days.
WINDOWS = {"tries_24h": 1, "tries_7d": 7}

_SLICES_PER_DAY = 24 * 60 // SLICE_MINUTES


def _trailing_attempt_count(partition_by: str, order_by: str, length: str) -> str:
    """Return SQL that sums ``tries`` over a trailing window of ``length``, excluding the lower bound.

    Subtracting two running totals takes linear time, unlike a sliding window frame.
    """
    sum_prefix = f"sum(tries) OVER (PARTITION BY {partition_by} ORDER BY {order_by}"
    sum_before_window = (
        f"{sum_prefix} RANGE BETWEEN UNBOUNDED PRECEDING AND {length} PRECEDING)"
    )
    return f"({sum_prefix}) - coalesce({sum_before_window}, 0))"


def rolling_contact_load(attempts: DataFrame) -> DataFrame:
    """Compute current and trailing attempt counts and the previous attempt time per loan and timestamp.

    Hot keys are partitioned by time-of-day slot to reduce skew. A window of whole days starts and
    ends in the same slot, so that slot's rows resolve both boundaries exactly. All other slots
    contribute only whole time slices, whose totals come from a small pre-aggregated table.
    """
    valid_attempts = attempts.filter(all_not_null("loanmstid", "createddate"))
    window = SkewAwareWindow(
        ["loanmstid"], "createddate", find_hot_keys(valid_attempts, ["loanmstid"])
    )
    slice_exprs = {"slice": window.slice, "slot": f"{window.slice} % {_SLICES_PER_DAY}"}
    counts = with_columns(
        aggregate(valid_attempts, ["loanmstid", "createddate"], tries="sum(tries)"),
        **slice_exprs,
    )

    partition_by = "loanmstid, slot" if window.hot else "loanmstid"
    rolling_counts = with_columns(
        counts,
        **{
            name: _trailing_attempt_count(
                partition_by, "createddate", f"INTERVAL '{days}' DAY"
            )
            for name, days in WINDOWS.items()
        },
        previous_time=f"lag(createddate) OVER (PARTITION BY {partition_by} ORDER BY createddate)",
    )
    if window.hot:
        rolling_counts = _add_cross_slot_counts(
            rolling_counts,
            with_columns(valid_attempts.filter(window.hot), **slice_exprs),
        )
    return rolling_counts.select(
        "loanmstid", "createddate", "tries", *WINDOWS, "previous_time"
    )


def _add_cross_slot_counts(
    rolling_counts: DataFrame, hot_attempts: DataFrame
) -> DataFrame:
    slice_key = ["loanmstid", "slot", "slice"]
    slice_totals = aggregate(
        hot_attempts, slice_key, tries="sum(tries)", last_time="max(createddate)"
    )

    def count_in_other_slots(days: int) -> str:
        length = str(days * _SLICES_PER_DAY)
        all_slots_count = _trailing_attempt_count("loanmstid", "slice", length)
        return f"{all_slots_count} - {_trailing_attempt_count('loanmstid, slot', 'slice', length)}"

    cross_slot_counts = project(
        slice_totals,
        *slice_key,
        **{
            f"other_{name}": count_in_other_slots(days)
            for name, days in WINDOWS.items()
        },
        earlier_time="lag(last_time) OVER (PARTITION BY loanmstid ORDER BY slice)",
    )
    return with_columns(
        rolling_counts.join(cross_slot_counts, slice_key, "left"),
        **{name: total(name, f"other_{name}") for name in WINDOWS},
        previous_time="greatest(previous_time, earlier_time)",
    )
