"""Skew-aware ordered operations per key (previous and next rows, running sums, as-of joins).

A window sends all rows of a key to one task. Here the rows of a hot key are split into time
slices instead. Each slice is scanned by its own task, and per-slice aggregates carry the running
state across slices. Non-hot keys form a single slice and need no cross-slice aggregation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from duesight.functions.dates import time_slice
from duesight.functions.values import one_of, total
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
    union_by_name,
)

logger = logging.getLogger(__name__)

# A key with more rows than this is hot.
HOT_KEY_ROWS = 20_000
# Only the N largest hot keys are sliced. Any other key holds at most 1/N of the rows.
MAX_NAMED_HOT_KEYS = 5_000
SLICE_MINUTES = 5

# How to merge the partial aggregate of a row's own slice with that of the other slices.
_MERGE_FUNCTIONS = {
    "sum": total,
    "min": lambda *partials: f"least({', '.join(partials)})",
    "max": lambda *partials: f"greatest({', '.join(partials)})",
}


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample_fraction: float = 1.0
) -> str | None:
    """Return a SQL predicate matching all rows of hot keys, or None if the sample has no hot keys."""
    key_hash = f"xxhash64({', '.join(keys)})"
    sampled = rows.sample(sample_fraction, seed=0) if sample_fraction < 1 else rows
    key_counts = aggregate(sampled, [f"{key_hash} AS key_hash"], size="count(*)")
    oversized = key_counts.filter(f"size > {int(HOT_KEY_ROWS * sample_fraction)}")
    hot_keys = (
        oversized.orderBy("size", "key_hash", ascending=False)
        .limit(MAX_NAMED_HOT_KEYS)
        .collect()
    )
    logger.info("found %d hot value(s) of %s", len(hot_keys), ", ".join(keys))
    return one_of(key_hash, (row.key_hash for row in hot_keys)) if hot_keys else None


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and ordered by ``time``, then ``ties``. Keys and times must be non-null.

    ``hot`` is the predicate from ``find_hot_keys``. It affects only partitioning, never the result.
    Aggregates are given as ``name=(function, expression)`` with ``sum``, ``min`` or ``max``.
    """

    keys: Sequence[str]
    time: str
    hot: str | None
    ties: Sequence[str] = ()

    @property
    def slice(self) -> str:
        """SQL expression for a row's time slice number; 0 for non-hot keys."""
        return (
            f"if({self.hot}, {time_slice(self.time, SLICE_MINUTES)}, 0)"
            if self.hot
            else "0L"
        )

    def before(self, rows: DataFrame, **aggregates: tuple[str, str]) -> DataFrame:
        """Add aggregates over the key's preceding rows. For an empty frame, sum is 0 and min/max are null."""
        return self._scan(rows, aggregates, "ASC")

    def after(self, rows: DataFrame, **aggregates: tuple[str, str]) -> DataFrame:
        """Add aggregates over the key's following rows."""
        return self._scan(rows, aggregates, "DESC")

    def _scan(
        self, rows: DataFrame, aggregates: Mapping[str, tuple[str, str]], direction: str
    ) -> DataFrame:
        def over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
            return f"""OVER (PARTITION BY {', '.join(partition_by)}
                             ORDER BY {', '.join(f'{column} {direction}' for column in order_by)}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

        agg_exprs = {
            name: f"{function}({value})"
            for name, (function, value) in aggregates.items()
        }
        functions = {name: function for name, (function, _) in aggregates.items()}
        partition_keys = [*self.keys, "_slice"] if self.hot else self.keys
        sliced = with_columns(rows, _slice=self.slice)
        slice_window = over_clause(partition_keys, [self.time, *self.ties])
        scanned = with_columns(
            sliced,
            **{name: f"{expr} {slice_window}" for name, expr in agg_exprs.items()},
        )
        if self.hot:
            cross_slice_window = over_clause(self.keys, ["_slice"])
            cross_slice_aggs = project(
                aggregate(sliced.filter(self.hot), partition_keys, **agg_exprs),
                *partition_keys,
                **{
                    f"_{name}": f"{function}({name}) {cross_slice_window}"
                    for name, function in functions.items()
                },
            )
            scanned = scanned.join(cross_slice_aggs, list(partition_keys), "left")
        merged_exprs = {
            name: _MERGE_FUNCTIONS[function](name, f"_{name}" if self.hot else "NULL")
            for name, function in functions.items()
        }
        return project(scanned, *rows.columns, **merged_exprs)


def last_at_or_before(
    rows: DataFrame, time: str, events: DataFrame, event_time: str, key: str
) -> DataFrame:
    """Backward as-of join: add ``event``, the key's latest event at or before each row's time, or null.

    Timestamp ties go to the event with the greatest values in the remaining columns.
    """
    return _as_of_join(rows, time, events, event_time, key, forward=False)


def first_after(
    rows: DataFrame, time: str, events: DataFrame, event_time: str, key: str
) -> DataFrame:
    """Forward as-of join: add ``event``, the key's earliest event strictly after each row's time, or null.

    Timestamp ties go to the event with the smallest values in the remaining columns.
    """
    return _as_of_join(rows, time, events, event_time, key, forward=True)


def _as_of_join(
    rows: DataFrame,
    time: str,
    events: DataFrame,
    event_time: str,
    key: str,
    forward: bool,
) -> DataFrame:
    agg_function = "min" if forward else "max"
    payload_columns = [
        column for column in events.columns if column not in (key, event_time)
    ]
    event_structs = project(
        events.filter(all_not_null(key, event_time)),
        key,
        **{time: event_time},
        _mark=f"struct({', '.join([event_time, *payload_columns])})",
    )

    def match_events(
        probes: DataFrame, event_structs: DataFrame, window: SkewAwareWindow
    ) -> DataFrame:
        # Union both sides into one sequence, where an event sorts before a probe with the same timestamp.
        merged = with_columns(
            union_by_name([probes, event_structs]), _probe="_mark IS NULL"
        )
        scan = window.after if forward else window.before
        return (
            scan(merged, event=(agg_function, "_mark"))
            .filter("_probe")
            .drop("_mark", "_probe")
        )

    has_key_and_time = all_not_null(key, time)
    probes = rows.filter(has_key_and_time)
    is_hot_key = find_hot_keys(
        union_by_name([probes.select(key), event_structs.select(key)]), [key]
    )
    window = SkewAwareWindow([key], time, hot=None, ties=["_probe"])
    if is_hot_key is None:
        return union_by_name(
            [
                match_events(probes, event_structs, window),
                rows.filter(f"NOT ({has_key_and_time})"),
            ]
        )

    # A hot key may have many rows at a single timestamp, so scan only distinct timestamps.
    hot_key_matches = match_events(
        probes.filter(is_hot_key).select(key, time).distinct(),
        aggregate(
            event_structs.filter(is_hot_key),
            [key, time],
            _mark=f"{agg_function}(_mark)",
        ),
        replace(window, hot="true"),
    )
    return union_by_name(
        [
            match_events(
                probes.filter(f"NOT {is_hot_key}"),
                event_structs.filter(f"NOT {is_hot_key}"),
                window,
            ),
            lookup_join(probes.filter(is_hot_key), hot_key_matches, [key, time]),
            rows.filter(f"NOT ({has_key_and_time})"),
        ]
    )
