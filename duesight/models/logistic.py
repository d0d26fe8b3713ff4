"""Weighted logistic regression on pre-aggregated class counts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions.values import literal
from duesight.operators.relational import with_columns, project, union_by_name
from duesight.session import checkpoint, new_work_folder
from duesight.sources.files import resolve_hadoop_path

MAX_ITERATIONS = 50
TOLERANCE = 1e-4
# Scores are clipped to [_EPSILON, 1 - _EPSILON] to keep log loss finite.
_EPSILON = 1e-9


def with_features(df: DataFrame, *feature_exprs: str) -> DataFrame:
    """Assemble numeric SQL expressions into a ``features`` vector column."""
    feature_array = F.expr(f"CAST(array({', '.join(feature_exprs)}) AS ARRAY<DOUBLE>)")
    return df.withColumn("features", array_to_vector(feature_array))


def fit_logistic(
    training_df: DataFrame, num_features: int, reg_param: float
) -> LogisticRegressionModel:
    """Fit a model on ``features`` vectors weighted by their ``positives`` and ``negatives`` counts.

    A pseudo-count of 0.5 is added to each class so that fitting succeeds even if one class is missing.
    """
    zero_vector_df = training_df.sparkSession.range(1, numPartitions=1).withColumn(
        "features", array_to_vector(F.expr(f"array_repeat(0D, {num_features})"))
    )
    prior = project(zero_vector_df, "features", positives="0.5D", negatives="0.5D")
    examples = union_by_name(
        [training_df.select("features", "positives", "negatives"), prior]
    ).selectExpr(
        "features", "stack(2, 1D, positives, 0D, negatives) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    return estimator.fit(checkpoint(examples.filter("weight > 0")))


def score(model: LogisticRegressionModel, *feature_exprs: str) -> str:
    """Build a native SQL expression for the positive-class probability, for small feature sets."""
    terms = (
        f"{literal(float(weight))} * ({expr})"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return _clip_probability(
        f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"
    )


def with_score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the same probability that ``score`` computes, for high-dimensional ``features`` vectors."""
    predictions = _strip_training_summary(df.sparkSession, model).transform(df)
    scored_df = predictions.withColumn("score", vector_to_array("probability")[1])
    return with_columns(scored_df, score=_clip_probability("score"))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Return a serialisable copy of ``model`` that can be sent to executors.

    A fitted model's training summary references the session, which Spark cannot serialise once it has
    observed metrics. Saving and reloading drops the summary, whereas ``copy`` keeps it.
    """
    model_dir = new_work_folder(spark, "model")
    model.write().session(spark).save(model_dir)
    loaded_model = LogisticRegressionModel.read().session(spark).load(model_dir)
    file_system, path = resolve_hadoop_path(spark, model_dir)
    file_system.delete(path, True)
    return loaded_model


def _clip_probability(probability: str) -> str:
    return f"least(greatest({probability}, {_EPSILON}), 1 - {_EPSILON})"
