"""Text classifier that detects promises to pay in call summaries, complementing the keyword rules."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from duesight.functions.terms import IS_PROMISE
from duesight.functions.text import is_blank
from duesight.functions.values import literal
from duesight.models.logistic import fit_logistic, with_score
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
    union_by_name,
)

NUM_HASH_FEATURES = 2**14
REG_PARAM = 0.02

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def score_call_summaries(
    calls: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Train on call summaries before ``today`` and score those on or after it."""
    valid_calls = calls.filter(
        f"{all_not_null('queue_id', 'createddate')} AND NOT {is_blank('conclusion')}"
    )
    in_scoring_period = f"attempt_date >= {literal(today)}"
    flag_dfs = [
        project(responses.filter(IS_PROMISE), queue_id="voicebotqueueid", promised="1"),
        project(valid_calls.filter(in_scoring_period), "queue_id", scored="true"),
    ]
    queue_flags = aggregate(
        union_by_name(flag_dfs),
        ["queue_id"],
        promised="max(promised)",
        scored="bool_or(scored)",
    )
    labelled_df = with_columns(
        lookup_join(valid_calls, queue_flags, ["queue_id"]),
        promised="coalesce(promised, 0)",
    )

    # Redials share their queue id's label, so exclude scored queue ids from training to avoid leakage.
    training_df = aggregate(
        labelled_df.filter(f"NOT {in_scoring_period} AND scored IS NULL"),
        ["conclusion"],
        positives="sum(promised)",
        negatives="sum(1 - promised)",
    )
    model = fit_logistic(
        _with_ngram_features(training_df), NUM_HASH_FEATURES, REG_PARAM
    )
    return with_score(
        _with_ngram_features(labelled_df.filter(in_scoring_period)), model
    ).selectExpr(
        "loanmstid",
        "queue_id AS voicebotqueueid",
        "createddate",
        "conclusion",
        "promised",
        "score",
    )


def _with_ngram_features(df: DataFrame) -> DataFrame:
    """Add a binary ``features`` vector of the summary's hashed unigrams and bigrams."""
    tokens_df = with_columns(
        df,
        words=f"regexp_extract_all(lower(coalesce(conclusion, '')), {literal(_TOKEN_PATTERN)}, 0)",
    )
    bigrams = "transform(words, (word, n) -> concat_ws(' ', word, get(words, n + 1)))"
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hashing_tf.transform(
        with_columns(tokens_df, terms=f"concat(words, {bigrams})")
    )
