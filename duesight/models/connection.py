"""Predict voice call connection probability to help choose call times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from duesight.functions.values import flag, literal
from duesight.models.logistic import fit_logistic, score, with_features
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
)
from duesight.session import checkpoint

# Number of pseudo-calls used to smooth each loan's connection rate towards the global rate.
PRIOR_PSEUDO_COUNT = 4
REG_PARAM = 0.001

_HOUR_FEATURES = [flag(f"hour = {hour}") for hour in range(24)]


def score_call_connections(calls: DataFrame, today: date) -> DataFrame:
    """Score calls on or after ``today`` using the loan's call history and the hour of day."""
    valid_calls = with_columns(
        calls.filter(all_not_null("loanmstid", "createddate")), hour="hour(createddate)"
    )
    hourly_counts = aggregate(
        valid_calls.filter(f"attempt_date < {literal(today)}"),
        ["loanmstid", "hour"],
        hits="count_if(connected)",
        misses="count_if(NOT connected)",
    )
    loan_stats = checkpoint(
        aggregate(
            hourly_counts,
            ["loanmstid"],
            answered="sum(hits)",
            dialled="sum(hits + misses)",
            hours="collect_list(struct(hour, hits, misses))",
        )
    )
    global_rate_expr = (
        "(coalesce(sum(answered), 0) + 1) / (coalesce(sum(dialled), 0) + 2)"
    )
    prior = (
        aggregate(loan_stats, [], rate=global_rate_expr).first().rate
        * PRIOR_PSEUDO_COUNT
    )

    def smoothed_log_odds(answered: str, dialled: str) -> str:
        successes = f"{answered} + {literal(prior)}"
        return f"ln(({successes}) / ({dialled} + {PRIOR_PSEUDO_COUNT} - ({successes})))"

    # Use leave-one-out encoding so that a call's own outcome does not leak into its history feature.
    outcomes = loan_stats.selectExpr("answered", "dialled", "inline(hours)").selectExpr(
        "*", "stack(2, 1, hits, 0, misses) AS (hit, calls)"
    )
    training_df = aggregate(
        outcomes.filter("calls > 0"),
        [
            "hour",
            f"rint({smoothed_log_odds('answered - hit', 'dialled - 1')} * 20) / 20 AS history",
        ],
        positives="sum(calls * hit)",
        negatives="sum(calls * (1 - hit))",
    )
    model = fit_logistic(
        with_features(training_df, "history", *_HOUR_FEATURES),
        1 + len(_HOUR_FEATURES),
        REG_PARAM,
    )

    scoring_df = lookup_join(
        valid_calls.filter(f"attempt_date >= {literal(today)}"),
        loan_stats,
        ["loanmstid"],
    )
    history_expr = smoothed_log_odds("coalesce(answered, 0)", "coalesce(dialled, 0)")
    return project(
        scoring_df,
        "loanmstid",
        voicebotqueueid="queue_id",
        createddate="createddate",
        connected_flag=flag("connected"),
        score=score(model, history_expr, *_HOUR_FEATURES),
    )
