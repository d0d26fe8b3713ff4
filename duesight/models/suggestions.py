"""Suggest ranked labels for out-of-vocabulary outcome texts.

Each character trigram in the recognised texts votes for the labels it co-occurs with. An
unrecognised text is assigned the label with the most votes across its trigrams. There are no
pairwise text comparisons, so the cost is linear in the total text length.

This handles misspellings well but is often wrong for entirely new wording, so review the suggestions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import first_by
from duesight.functions.text import cleaned, trimmed
from duesight.functions.values import literal
from duesight.operators.relational import aggregate, with_columns, lookup_join, project
from duesight.quality.coverage import IS_UNRECOGNISED
from duesight.session import checkpoint

MIN_CONFIDENCE = 0.3

# Weight of a text's channel and connection state. Negligible unless none of its trigrams match.
_CONTEXT_WEIGHT = 1e-6
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"


def suggest_labels(
    classified_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one suggested label per channel and unrecognised text in the classified attempts.

    The label is null below ``min_confidence`` to avoid misleading vocabulary maintainers.
    """
    label_struct = "struct(entry.rank_val, entry.ranked_label, entry.category)"
    texts = checkpoint(
        aggregate(
            with_columns(classified_df, own_words=cleaned("match_folded")),
            [
                "channel",
                f"{trimmed('own_words')} AS text_key",
                f"{IS_UNRECOGNISED} AS unknown",
                f"if(entry.rank_val IS NULL, NULL, {label_struct}) AS label",
            ],
            attempts="count(*)",
            context="concat(channel, if(avg(connected_flag) < 0.5, ' unconnected', ' connected'))",
        )
    )
    unlabelled_df = texts.filter("unknown").drop("label")
    predictions = predict_labels(texts.filter("label IS NOT NULL"), unlabelled_df)
    return project(
        with_columns(
            predictions,
            label=f"if(confidence >= {literal(min_confidence)}, label, NULL)",
        ),
        "channel",
        "text_key",
        "attempts",
        suggested_label="label.ranked_label",
        rank_val="label.rank_val",
        category="label.category",
        confidence="confidence",
    )


def predict_labels(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Predict a ``label`` for each unlabelled text, with its margin over the runner-up as ``confidence``.

    Both inputs require ``text_key`` and ``context``; ``labelled_df`` also requires ``label`` and ``attempts``.
    A text with no matching trigrams falls back to its context's most common label, with confidence 0.
    """
    # Log-scale the counts so that frequent texts weigh more without dominating rare ones.
    label_weights = aggregate(
        _explode_ngrams(labelled_df), ["gram", "label"], weight="log1p(sum(attempts))"
    )
    ngram_index = aggregate(
        label_weights,
        ["gram"],
        total="sum(weight)",
        votes="collect_list(struct(label, weight))",
    )
    keyed_df = with_columns(
        unlabelled_df, text_id="unhex(md5(concat(context, ':', text_key)))"
    )
    votes = lookup_join(
        _explode_ngrams(keyed_df), ngram_index, ["gram"], "inner"
    ).selectExpr("text_id", "share", "total", "inline(votes)")
    label_scores = aggregate(
        votes, ["text_id", "label"], votes="bround(sum(share * weight / total), 12)"
    )
    top_labels = aggregate(
        label_scores,
        ["text_id"],
        winner=first_by(["-votes"], ["label"]),
        shares="sort_array(collect_list(votes), false)",
    )
    return project(
        keyed_df.join(top_labels, "text_id", "left"),
        *unlabelled_df.columns,
        label="winner.label",
        confidence="coalesce(bround(shares[0] - coalesce(get(shares, 1), 0), 4), 0)",
    )


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct ``gram``, with its weight within the text as ``share``."""
    normalised_text = f"regexp_replace(concat(' ', text_key, ' '), {literal(_NON_LETTER_PATTERN)}, ' ')"
    trigrams = f"array_distinct(regexp_extract_all({normalised_text}, {literal('(?=(...))')}, 1))"
    trigrams_df = with_columns(
        with_columns(texts, grams=trigrams), gram_count="size(grams)"
    )
    exploded_df = trigrams_df.selectExpr(
        "*", "posexplode(array_prepend(grams, context)) AS (place, gram)"
    )
    return with_columns(
        exploded_df, share=f"if(place = 0, {_CONTEXT_WEIGHT}, 1 / gram_count)"
    )
