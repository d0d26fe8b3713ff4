"""Tests that compare approximate queries with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from duesight.analytics.transitions import solve_sparse
from duesight.models.suggestions import MIN_CONFIDENCE, predict_labels
from duesight.queries import dialling, models
from duesight.queries.definitions import load_query_sql, render_sql
from duesight.session import checkpoint_with_metrics
from duesight.sources.schemas import SOURCE_TABLES
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, connect_duckdb, get_data_dir
from tests.rows import make_voice_call, june_datetime, make_response, sources, values

TODAY = datetime(2026, 6, 16)


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_dir("sf0.1")


def build_attempts_query(sql: str) -> str:
    return render_sql(f"-- uses: all_attempts valid_responses\n{sql}")


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(build_attempts_query(sql)).fetchall()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_approx_reach_is_close_to_exact_counts(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT bankmstid, grain, date_trunc(grain, createddate)::DATE, count(*),
                  count(DISTINCT loanmstid), count(DISTINCT loanmstid) FILTER (connected)
           FROM (SELECT *, unnest(['day', 'month']) AS grain FROM all_attempts)
           WHERE bankmstid IS NOT NULL AND loanmstid IS NOT NULL AND createddate IS NOT NULL
           GROUP BY ALL""",
    )
    actual = sorted(dialling.approx_reach(spark, folder).collect())
    for estimate, exact in zip(actual, sorted(expected), strict=True):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.03, abs=1)


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT bankmstid, channel, createddate::DATE, list(duration) FROM all_attempts
           WHERE connected AND isfinite(duration) AND bankmstid IS NOT NULL AND createddate IS NOT NULL
           GROUP BY ALL""",
    )
    actual = sorted(dialling.approx_duration_quantiles(spark, folder).collect())
    for row, (*group_key, durations) in zip(actual, sorted(expected), strict=True):
        assert row[:4] == (*group_key, len(durations))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            assert value in durations
            assert np.mean(np.less(durations, value)) <= quantile + 0.005
            assert np.mean(np.less_equal(durations, value)) >= quantile - 0.005


def test_approx_overdialled_loans_finds_heavy_hitters(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT channel, loanmstid, count(*), sum(count(*)) OVER (PARTITION BY channel)
           FROM all_attempts WHERE loanmstid IS NOT NULL GROUP BY channel, loanmstid""",
    )
    actual = {
        row[:2]: row[2:]
        for row in dialling.approx_overdialled_loans(spark, folder).collect()
    }
    assert actual
    for channel, loan_id, attempts, total in expected:
        if (channel, loan_id) in actual:
            assert attempts >= 0.005 * total
            assert actual[channel, loan_id] == (
                total,
                pytest.approx(attempts, abs=0.001 * total),
            )
        else:
            assert attempts < 0.01 * total


def test_promise_probabilities_satisfy_transition_equations(spark, awkward, hot_keys):
    calls = connect_duckdb(awkward).execute(
        f"""SELECT disposition, lead(disposition) OVER loan, lead(is_ptp_source) OVER loan
            FROM ({load_query_sql('voice_dispositions')})
            WINDOW loan AS (PARTITION BY loanmstid
                            ORDER BY createddate, voicebotqueueid, disposition, is_ptp_source)"""
    )
    actual = {
        row.disposition: row
        for row in dialling.outcome_promise_chance(spark, awkward).collect()
    }
    transitions = defaultdict(list)
    for label, *next_call in calls.fetchall():
        transitions[label].append(next_call)
    assert set(actual) == set(transitions)
    assert any(
        row.promise_chance > row.promised_next / row.calls for row in actual.values()
    )
    for label, rows in transitions.items():
        promise_counts = Counter(promised for _, promised in rows)
        probabilities = [
            0 if next_label is None else promised or actual[next_label].promise_chance
            for next_label, promised in rows
        ]
        assert actual[label][1:] == (
            len(rows),
            promise_counts[1],
            promise_counts[None],
            pytest.approx(np.mean(probabilities)),
        )


@pytest.mark.parametrize(("labels", "stay"), [(50_000, 0.5), (40, 1 - 1e-7)])
def test_solve_sparse_handles_large_or_ill_conditioned_systems(labels, stay):
    probabilities = np.random.default_rng(0).random(labels)

    def matvec(x):
        return x - stay * np.roll(x, 1)

    assert (
        np.abs(solve_sparse(matvec, matvec(probabilities)) - probabilities).max() < 1e-6
    )


MODEL_INPUT_QUERIES = {
    "payment_propensity": """
        SELECT loanmstid,
               count(*) FILTER (collectedamt > 0 AND collecteddate < '2026-06-16') AS earlier_payments,
               (count(*) FILTER (collectedamt > 0 AND collecteddate >= '2026-06-16'
                                 AND collecteddate < '2026-07-01') > 0)::INT AS paid_later
        FROM loanmst LEFT JOIN payments USING (loanmstid) GROUP BY loanmstid""",
    "call_connect_model": """
        SELECT loanmstid, queue_id AS voicebotqueueid, createddate, connected::INT AS connected_flag
        FROM all_attempts
        WHERE channel = 'VoiceBot' AND loanmstid IS NOT NULL AND createddate >= '2026-06-16'""",
    "promise_text_model": """
        SELECT loanmstid, queue_id AS voicebotqueueid, createddate, conclusion,
               (EXISTS (FROM valid_responses r WHERE promise AND r.voicebotqueueid = queue_id))::INT
                   AS promised
        FROM all_attempts
        WHERE channel = 'VoiceBot' AND queue_id IS NOT NULL AND createddate >= '2026-06-16'
          AND trim(conclusion, {space}) <> ''""",
    "loan_segments": """
        SELECT loanmstid, count(*) AS attempts, avg(connected::INT) AS connected_share,
               (SELECT count(*) FROM valid_responses r WHERE promise AND r.loanmstid = a.loanmstid)
                   AS promises,
               (SELECT count(*) FROM payments p WHERE collectedamt > 0 AND p.loanmstid = a.loanmstid)
                   AS payment_rows
        FROM all_attempts a WHERE loanmstid IS NOT NULL GROUP BY loanmstid""",
}


@pytest.mark.parametrize("name", MODEL_INPUT_QUERIES)
def test_model_returns_one_valid_prediction_per_input_row(spark, awkward, name):
    result_df = getattr(models, name)(spark, awkward)
    prediction_col = result_df.columns[-1]
    assert (
        assert_matches_sql(
            result_df.drop(prediction_col),
            build_attempts_query(MODEL_INPUT_QUERIES[name]),
            awkward,
        )
        > 0
    )
    is_valid = (
        "segment BETWEEN 0 AND 4"
        if prediction_col == "segment"
        else "score > 0 AND score < 1"
    )
    assert result_df.where(f"({is_valid}) IS NOT TRUE").count() == 0


@pytest.mark.parametrize("name", [*MODEL_INPUT_QUERIES, "unranked_text_suggestions"])
def test_model_handles_insufficient_training_data(spark, name):
    only_call = make_voice_call(
        1, 1, "xyz", createddate=june_datetime(20), conclusion="words"
    )
    assert (
        len(
            getattr(models, name)(
                spark, sources(spark, 1, voicebot_history=[only_call])
            ).collect()
        )
        == 1
    )


def test_propensity_outperforms_payment_count_baseline(spark):
    loans = models.payment_propensity(spark, get_data_dir("sf0.1")).toPandas()
    baseline_auc = compute_roc_auc(loans.earlier_payments, loans.paid_later)
    assert compute_roc_auc(loans.score, loans.paid_later) > baseline_auc + 0.03
    assert loans.score.mean() == pytest.approx(loans.paid_later.mean(), abs=0.05)


def test_propensity_has_no_temporal_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for table in SOURCE_TABLES:
        if table.time:
            time_index = list(table.columns).index(table.time)
            tables[table.name] = [
                row
                for row in tables[table.name]
                if row[time_index] and row[time_index] < TODAY
            ]
    full_data_scores, past_only_scores = (
        dict(values(models.payment_propensity(spark, data_dir), "loanmstid", "score"))
        for data_dir in (awkward, write_tables(tmp_path, tables))
    )
    assert full_data_scores == pytest.approx(past_only_scores, abs=1e-9)


def test_connect_model_outperforms_base_rate(spark):
    data_dir = get_data_dir("sf0.1")
    calls = models.call_connect_model(spark, data_dir).toPandas()
    ((base_rate,),) = run_reference_query(
        data_dir,
        """SELECT avg(connected::INT) FROM all_attempts
           WHERE channel = 'VoiceBot' AND loanmstid IS NOT NULL AND createddate < '2026-06-16'""",
    )

    def log_loss(score) -> float:
        return -np.log(np.where(calls.connected_flag == 1, score, 1 - score)).mean()

    assert log_loss(calls.score) < 0.93 * log_loss(base_rate)


def test_text_model_predicts_held_out_promises(spark):
    calls = models.promise_text_model(spark, get_data_dir("sf0.1")).toPandas()
    assert compute_roc_auc(calls.score, calls.promised) >= 0.75
    assert calls.groupby("conclusion").score.nunique().max() == 1


def test_text_model_has_no_label_leakage(spark):
    calls = [
        make_voice_call(1, 1, conclusion="will pay"),
        make_voice_call(1, 2, conclusion="hung up"),
        make_voice_call(1, 3, conclusion="thinking"),
        make_voice_call(1, 3, conclusion="thinking", createddate=june_datetime(20)),
    ]

    def score(*promised_queue_ids: int) -> float:
        responses = [
            make_response(1, "Pending", voicebotqueueid=queue_id)
            for queue_id in promised_queue_ids
        ]
        tables = sources(spark, voicebot_history=calls, responses=responses)
        return models.promise_text_model(spark, tables).first().score

    assert math.isclose(score(1), score(1, 3))


def test_text_model_scores_in_session_with_observed_metrics(spark):
    checkpoint_with_metrics(spark.range(1), rows="count(*)")
    # The call summaries are synthetic test data.
    calls = [
        make_voice_call(1, 1, conclusion="will pay"),
        make_voice_call(1, 2, conclusion="hung up"),
        make_voice_call(1, 3, conclusion="will pay", createddate=june_datetime(20)),
        make_voice_call(1, 4, conclusion="hung up", createddate=june_datetime(20)),
    ]
    tables = sources(
        spark,
        voicebot_history=calls,
        responses=[make_response(1, "Pending", voicebotqueueid=1)],
    )
    scores = dict(
        values(models.promise_text_model(spark, tables), "voicebotqueueid", "score")
    )
    assert list(scores) == [3, 4]
    assert scores[3] > 0.5 > scores[4]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    loans = models.loan_segments(spark, get_data_dir(scale)).toPandas()
    features = np.log1p(loans[["attempts", "promises", "payment_rows"]]).assign(
        share=loans.connected_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(loans.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == loans.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(loans)), loans.segment].sum()
        <= 0.5 * (features.values**2).sum()
    )


def test_suggestions_use_labels_of_similar_recognised_texts(spark):
    # Two of these texts are intentionally misspelt.
    texts = [
        "customer refused",
        "wrong number",
        "wrong number",
        "custmer refusd",
        "wrng numbr 7",
        "404",
    ]
    calls = [make_voice_call(1, queue_id, text) for queue_id, text in enumerate(texts)]
    suggestions_df = models.unranked_text_suggestions(
        spark, sources(spark, voicebot_history=calls)
    )
    flagged_df = suggestions_df.selectExpr("*", "confidence > 0.3 AS sure")
    assert values(flagged_df, "text_key", "suggested_label", "sure") == [
        ("404", None, False),
        ("CUSTMER REFUSD", "Denied", True),
        ("WRNG NUMBR 7", "Wrong Contact", True),
    ]


@pytest.fixture(scope="module")
def known(spark):
    labelled_texts = connect_duckdb(get_data_dir("sf0.01")).execute(
        f"""SELECT upper(source_text), mode(disposition), count(*), ''
            FROM ({load_query_sql('voice_dispositions')})
            WHERE rank_val < 999 AND length(source_text) BETWEEN 8 AND 80 GROUP BY 1"""
    )
    return spark.createDataFrame(
        labelled_texts.fetchall(),
        "text_key STRING, label STRING, attempts BIGINT, context STRING",
    )


@pytest.fixture(scope="module")
def held_out_accuracy(known) -> tuple[float, float]:
    """Return the 4-fold cross-validation accuracy of high- and low-confidence predictions."""
    # Texts that differ only in punctuation and digits are assigned to the same fold.
    folds_df = known.selectExpr(
        "*", "pmod(xxhash64(regexp_replace(text_key, '[^A-Z]', '')), 4) AS fold"
    )
    predictions = []
    for fold in range(4):
        train_df = folds_df.where(f"fold <> {fold}")
        # Labels absent from the training set cannot be predicted, so their texts are not scored.
        test_df = folds_df.where(f"fold = {fold}").join(train_df, "label", "left_semi")
        predictions += predict_labels(
            train_df, test_df.withColumnRenamed("label", "truth")
        ).collect()
    high_confidence_correct, low_confidence_correct = (
        [
            row.label == row.truth
            for row in predictions
            if (row.confidence >= MIN_CONFIDENCE) == is_confident
        ]
        for is_confident in (True, False)
    )
    assert len(high_confidence_correct) > 10
    return np.mean(high_confidence_correct), np.mean(low_confidence_correct)


def test_high_confidence_suggestions_are_more_accurate_on_held_out_texts(
    held_out_accuracy,
):
    high_confidence_accuracy, low_confidence_accuracy = held_out_accuracy
    assert high_confidence_accuracy > low_confidence_accuracy


@pytest.mark.xfail(
    strict=True, reason="8 of 19 are right; letter runs help little with new wordings"
)
def test_high_confidence_suggestions_meet_accuracy_threshold_on_held_out_texts(
    held_out_accuracy,
):
    assert held_out_accuracy[0] > 0.6


def test_suggestions_recover_labels_of_unseen_misspellings(known):
    # Simulate a typo in each text by dropping its fifth character.
    misspelt_df = known.selectExpr(
        "overlay(text_key, '', 5, 1) AS text_key", "context", "label AS truth"
    )
    predictions_df = predict_labels(known, misspelt_df.dropDuplicates(["text_key"]))
    assert predictions_df.selectExpr("avg(if(label = truth, 1, 0))").first()[0] > 0.9
