"""Score text quality with weak supervision.

Heuristic rules (labeling functions) vote a document good or bad, or abstain. No labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from rule agreement across the corpus
(Ratner et al., "Data programming", 2016). Documents are then filtered on their posterior probability of
being good, so a single unreliable rule cannot veto a document as it could if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.llm.frames import ColumnPassthrough, require
from duesight.llm.runtime import make_text_udf
from duesight.llm.text_statistics import STATISTICS, measure_texts
from duesight.operators.relational import aggregate, with_columns

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Priors and their weight as a pseudo-count of documents. They keep the fit stable on a small corpus.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_WEIGHT = 20
_ACCURACY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates over ``STATISTICS``. ``bad`` takes precedence; if neither matches, the rule abstains."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


STANDARD_RULES = (
    QualityRule(
        "stop_words",
        bad="n_words >= 30 AND n_stop_words < 0.04 * n_words",
        good="n_stop_words > 0.12 * n_words",
    ),
    QualityRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    QualityRule(
        "sentences",
        bad="n_sentence_lines < 0.3 * n_lines",
        good="n_sentence_lines > 0.8 * n_lines",
    ),
    QualityRule("lettered_words", bad="n_lettered_words < 0.8 * n_words"),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.4 * n_letters"),
    QualityRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    QualityRule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by EM on the distinct rows of ``votes`` (1, 0 or -1), weighted by ``counts``."""
        model = cls(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * votes.shape[1])
        for _ in range(_MAX_ITERATIONS):
            expected_good = counts * model.posterior(votes)
            expected_correct = expected_good @ (votes > 0) + (
                counts - expected_good
            ) @ (votes < 0)
            accuracies = _smoothed_rate(
                expected_correct, counts @ (votes != 0), _PRIOR_ACCURACY
            )
            prev_model = model
            model = cls(
                float(
                    _smoothed_rate(expected_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
                ),
                tuple(np.clip(accuracies, *_ACCURACY_RANGE).tolist()),
            )
            if np.abs(model._log_odds - prev_model._log_odds).max() < _TOLERANCE:
                break
        return model

    @property
    def _log_odds(self) -> np.ndarray:
        probabilities = np.array([self.good_share, *self.accuracies])
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of ``votes``."""
        return 1 / (1 + np.exp(-self._log_odds[0] - votes @ self._log_odds[1:]))

    def posterior_sql(self, votes_col: str) -> str:
        """Return ``posterior`` as a SQL expression over the array column ``votes_col``."""
        prior, *weights = map(literal, self._log_odds.tolist())
        terms = [
            prior,
            *(f"{weight} * {votes_col}[{i}]" for i, weight in enumerate(weights)),
        ]
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def _smoothed_rate(successes, trials, prior: float):
    return (successes + prior * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)


def fit_label_model(
    documents: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from all ``documents``.

    Spark counts each distinct vote pattern. The number of patterns is bounded by the rule set (3,456 for
    the standard rules) rather than the corpus size, so EM runs on the driver without rescanning the data.
    """
    votes_df = _with_votes(ColumnPassthrough(documents, "text").rows, rules)
    patterns = sorted(aggregate(votes_df, ["votes"], seen="count(*)").collect())
    votes = np.array([row.votes for row in patterns]).reshape(-1, len(rules))
    return LabelModel.fit(votes, np.array([row.seen for row in patterns]))


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    min_quality: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the rules' ``votes``, the posterior ``quality`` and a ``kept`` flag.

    ``kept`` is true if the document is not ``base_failed`` (see ``BASE_FAILURE``) and its quality is at
    least ``min_quality``. If no ``model`` is given, one is fitted to ``documents``, counting every row
    regardless of its id. Null and empty texts have no words and are rejected.
    """
    require(len(rules) > 0, "at least one rule is needed")
    model = model or fit_label_model(documents, rules)
    require(len(model.accuracies) == len(rules), "the model was fitted to other rules")
    passthrough = ColumnPassthrough(documents, "text")
    scored_df = with_columns(
        _with_votes(passthrough.rows, rules),
        base_failed=BASE_FAILURE,
        quality=model.posterior_sql("votes"),
    )
    output_columns = {
        name: name for name in (*STATISTICS, "votes", "base_failed", "quality")
    }
    keep_expr = f"NOT base_failed AND quality >= {literal(min_quality)}"
    return passthrough.finish(scored_df, **output_columns, kept=keep_expr)


def _with_votes(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    stats_udf = make_text_udf(df.sparkSession, measure_texts, f"struct<{fields}>")
    stats_df = df.withColumn("statistics", stats_udf("text")).select(
        *df.columns, "statistics.*"
    )
    return with_columns(
        stats_df, votes=f"array({', '.join(rule.vote for rule in rules)})"
    )
