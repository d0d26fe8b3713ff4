"""Payment propensity model for prioritising the dialling queue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.terms import IS_DENIED, IS_PROMISE, IS_VALID_RESPONSE
from duesight.functions.values import flag, literal
from duesight.models.logistic import fit_logistic, score, with_features
from duesight.operators.relational import aggregate, project, union_by_name
from duesight.session import checkpoint

HORIZON_DAYS = 15
REG_PARAM = 0.001

# Predicates for the per-loan event counts, evaluated as of a cutoff date.
_COUNT_FEATURES = {
    "payments": "paid",
    "attempts": "connected IS NOT NULL",
    "connections": "connected",
    "promises": "promised",
    "open_promises": "promised AND due_day >= {day}",
    "refusals": "denied",
}
_FLAG_FEATURES = {"active": flag("isactive"), "protected": flag("dnd")}


def payment_propensity(
    loans: DataFrame,
    attempts: DataFrame,
    responses: DataFrame,
    payments: DataFrame,
    today: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each loan's probability of payment within the horizon starting ``today``.

    The model is trained on point-in-time features from one horizon ago, labelled with payments since,
    and applied to current features. Events on or after ``today`` never affect a score; payments in
    that period only populate ``paid_later``, which is used for backtesting.
    """
    horizon = timedelta(days=horizon_days)
    cutoffs = {"past": literal(today - horizon), "now": literal(today)}
    count_exprs = {
        f"{period}_{name}": f"count_if(day < {cutoff} AND {predicate.format(day=cutoff)})"
        for period, cutoff in cutoffs.items()
        for name, predicate in _COUNT_FEATURES.items()
    }
    label_exprs = {
        f"{period}_paid": f"max({flag(f'paid AND day >= {cutoff} AND day < date_add({cutoff}, {horizon_days})')})"
        for period, cutoff in cutoffs.items()
    }
    histories = aggregate(
        _union_events(attempts, responses, payments),
        ["loanmstid"],
        **count_exprs,
        **label_exprs,
    )
    zero_fill_exprs = {
        name: f"coalesce({name}, 0)" for name in [*count_exprs, *label_exprs]
    }
    features_df = checkpoint(
        project(
            loans.join(histories, "loanmstid", "left"),
            "loanmstid",
            **_FLAG_FEATURES,
            **zero_fill_exprs,
        )
    )
    means = aggregate(
        features_df, [], **{name: f"avg({name})" for name in count_exprs}
    ).first()

    def build_features(period: str) -> list[str]:
        # Counts grow as history accumulates, so normalise each by its mean at the same cutoff.
        names = [f"{period}_{name}" for name in _COUNT_FEATURES]
        return [
            *_FLAG_FEATURES,
            *(f"log1p({name} / {literal(means[name] or 1.0)})" for name in names),
        ]

    training_df = aggregate(
        features_df,
        [*_FLAG_FEATURES, *(f"past_{name}" for name in _COUNT_FEATURES)],
        positives="sum(past_paid)",
        negatives="sum(1 - past_paid)",
    )
    model = fit_logistic(
        with_features(training_df, *build_features("past")),
        len(build_features("past")),
        REG_PARAM,
    )
    return project(
        features_df,
        "loanmstid",
        earlier_payments="now_payments",
        paid_later="now_paid",
        score=score(model, *build_features("now")),
    )


def _union_events(
    attempts: DataFrame, responses: DataFrame, payments: DataFrame
) -> DataFrame:
    response_events = project(
        responses.filter(IS_VALID_RESPONSE),
        "loanmstid",
        day=day_of("responsedatetime"),
        promised=IS_PROMISE,
        denied=IS_DENIED,
        due_day=day_of("promisedatetime"),
    )
    payment_events = project(
        payments.filter("collectedamt > 0"),
        "loanmstid",
        day=day_of("collecteddate"),
        paid="true",
    )
    return union_by_name(
        [
            project(attempts, "loanmstid", "connected", day="attempt_date"),
            response_events,
            payment_events,
        ]
    )
