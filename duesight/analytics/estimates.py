"""Approximate monitoring metrics from mergeable sketches: one scan, with a bounded shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.dates import month_of
from duesight.functions.values import literal
from duesight.operators.relational import aggregate, all_not_null, project

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the error in a loan's count below 0.1% of its channel's attempts.
TRACKED_LOANS = 4_000
OVERDIALLED_SHARE = 0.0075


def estimate_reach(attempts: DataFrame) -> DataFrame:
    """Count attempts and estimate distinct loans attempted and reached per bank, by day and by month."""
    daily_sketches = aggregate(
        attempts.filter(all_not_null("bankmstid", "loanmstid", "createddate")),
        ["bankmstid", "attempt_date"],
        attempts="count(*)",
        tried=f"hll_sketch_agg(loanmstid, {DISTINCT_PRECISION})",
        reached=f"hll_sketch_agg(if(connected, loanmstid, NULL), {DISTINCT_PRECISION})",
    )
    grains_expr = f"stack(2, 'day', attempt_date, 'month', {month_of('attempt_date')})"
    return aggregate(
        daily_sketches.selectExpr("*", f"{grains_expr} AS (grain, period_start)"),
        ["bankmstid", "grain", "period_start"],
        attempts="sum(attempts)",
        tried_loans="hll_sketch_estimate(hll_union_agg(tried))",
        reached_loans="hll_sketch_estimate(hll_union_agg(reached))",
    )


def estimate_duration_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate duration quantiles of connected calls per bank, channel and day."""
    is_finite = f"abs(duration) < {literal(float('inf'))}"
    probabilities = ", ".join(map(str, QUANTILES.values()))
    daily_stats = aggregate(
        calls.filter(
            f"connected AND {is_finite} AND {all_not_null('bankmstid', 'createddate')}"
        ),
        ["bankmstid", "channel", "attempt_date AS call_date"],
        calls="count(*)",
        quantiles=f"percentile_approx(duration, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = {name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)}
    return project(
        daily_stats, "bankmstid", "channel", "call_date", "calls", **quantile_exprs
    )


def find_overdialled_loans(
    attempts: DataFrame, min_share: float = OVERDIALLED_SHARE
) -> DataFrame:
    """Find loans whose estimated share of a channel's attempts is at least ``min_share``."""
    per_channel = aggregate(
        attempts.filter("loanmstid IS NOT NULL"),
        ["channel"],
        channel_attempts="count(*)",
        frequent=f"approx_top_k(loanmstid, {TRACKED_LOANS}, {TRACKED_LOANS})",
    )
    return (
        per_channel.selectExpr(
            "*", "inline(frequent) AS (loanmstid, estimated_attempts)"
        )
        .filter(f"estimated_attempts >= channel_attempts * {literal(min_share)}")
        .select("channel", "loanmstid", "channel_attempts", "estimated_attempts")
    )
