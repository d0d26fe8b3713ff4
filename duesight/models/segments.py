"""K-means segmentation of loans by contact, connection, promise and payment behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from duesight.functions.terms import IS_PROMISE
from duesight.functions.values import literal
from duesight.models.logistic import with_features
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.session import checkpoint, map_concurrently

NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 50
TOLERANCE = 0.01

_PROFILE_COLUMNS = ["attempts", "connected_share", "promises", "payment_rows"]
_FEATURE_EXPRS = [
    "log1p(attempts)",
    "connected_share",
    "log1p(promises)",
    "log1p(payment_rows)",
]


def build_loan_profiles(
    attempts: DataFrame, responses: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate attempts, connection rate, promises and positive payments for each attempted loan."""
    events = union_by_name(
        [
            attempts.select("loanmstid", "connected"),
            project(responses.filter(IS_PROMISE), "loanmstid", promised="true"),
            project(payments.filter("collectedamt > 0"), "loanmstid", paid="true"),
        ]
    )
    profiles = aggregate(
        events.filter("loanmstid IS NOT NULL"),
        ["loanmstid"],
        attempts="count(connected)",
        connected_share="try_divide(count_if(connected), count(connected))",
        promises="count(promised)",
        payment_rows="count(paid)",
    )
    return profiles.filter("attempts > 0")


def segment_loans(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` to the output of ``build_loan_profiles``, numbered by increasing contact volume."""
    profiles = checkpoint(profiles)
    moments = ", ".join(
        f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS
    )
    feature_stats = aggregate(profiles, [], moments=f"array({moments})").first().moments
    scaled_exprs = [
        f"({expr} - {literal(mean)}) / {literal(stddev)}"
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_exprs:
        return with_columns(profiles, segment="0")
    training_df = checkpoint(
        with_features(
            aggregate(profiles, _PROFILE_COLUMNS, weight="count(*)"), *scaled_exprs
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        return estimator.fit(training_df)

    models = map_concurrently(profiles.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = [
        " + ".join(
            f"pow({expr} - {literal(float(coord))}, 2)"
            for expr, coord in zip(scaled_exprs, centroid)
        )
        for centroid in sorted(map(tuple, best_model.clusterCenters()))
    ]
    candidates = (
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return with_columns(
        profiles, segment=f"array_min(array({', '.join(candidates)})).segment"
    )
