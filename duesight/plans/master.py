"""Wide per-account tables that combine all features of a loan."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from duesight.operators import (
    calls,
    chats,
    connections,
    outcomes,
    prior,
    responses,
    timeline,
)
from duesight.operators.attempts import (
    BLAST,
    CALL_CHANNELS,
    CHANNELS,
    CHAT,
    VOICE,
    Channel,
    normalise_contact_log,
)
from duesight.operators.dispositions import classify, match_rules
from duesight.operators.relational import (
    aggregate,
    enrich_with_measures,
    with_columns,
    enrich,
    lookup_join,
    union_by_name,
    summarise,
)
from duesight.plans.scope import Scope
from duesight.plans.staging import StagedScope
from duesight.session import checkpoint, run_jobs_concurrently

_ATTEMPT_MEASURES = (
    calls.dial_totals(VOICE),
    calls.LATEST_CALL,
    calls.dial_totals(BLAST),
    calls.LATEST_BLAST,
    connections.CONNECTION_FLAGS,
    connections.LAST_CONNECTION,
    calls.CALL_DURATIONS,
    outcomes.BEST_OUTCOME,
    outcomes.LATEST_OUTCOME,
    *outcomes.LAST_DAY_OUTCOMES,
)
_TRUSTED_RESPONSE = "status IS NOT NULL AND trusted IS NOT FALSE"
_SENT_MESSAGE = "is_attempt"
_QUEUE_EVENT_MEASURES = (
    responses.LATEST_RESPONSES.only(_TRUSTED_RESPONSE),
    responses.PROMISE_COUNTS.only(_TRUSTED_RESPONSE),
    chats.REPRESENTATIVE_CHAT.only(_SENT_MESSAGE),
    chats.CHAT_FUNNEL.only(_SENT_MESSAGE),
    connections.CHAT_RESPONSES.only(_SENT_MESSAGE),
    prior.PRIOR_BEST_OUTCOME,
    calls.LATEST_CALL_FLAGS,
    timeline.OUTCOMES_BY_DAY,
)

# Measure columns that do not appear in any account table.
_UNUSED_COLUMNS = (
    "bankmstid",
    "createddate",
    "blast_duration",
    "blast_conclusion",
    "best_rank",
    "best_connected_flag",
    "prior_rank",
    "voice_response_time",
    "chat_response_time",
    "last_response_time",
    "last_response_status",
    "last_response_promise",
    "last_response_voice_queue_id",
)


def build_contact_log(scope: Scope) -> DataFrame:
    """Union the unclassified attempts of all channels, adding response flags to the chat rows."""
    return union_by_name(
        [scope.attempts(*CALL_CHANNELS), scope.with_chat_flags(scope.attempts(CHAT))]
    )


def activity_log(scope: Scope) -> DataFrame:
    """Return all rows of the three contact logs, including non-attempts, classified by their text."""

    def classify_channel(channel: Channel) -> DataFrame:
        return classify(
            normalise_contact_log(scope.log(channel), channel),
            channel,
            scope.vocabulary,
        )

    return union_by_name(
        scope.classifying(*(partial(classify_channel, channel) for channel in CHANNELS))
    )


def build_attempt_features(scope: Scope, details: bool) -> DataFrame:
    """Compute the per-loan features that depend only on the three contact logs, in a single aggregation."""

    def classify_voice_calls() -> DataFrame:
        df = scope.classified(VOICE)
        return calls.with_call_codes(df, scope.vocabulary.rules) if details else df

    def classify_blasts() -> DataFrame:
        df = scope.classified(BLAST)
        return calls.with_blast_codes(
            df, scope.vocabulary.rules, scope.policy.brief_call_seconds
        )

    log = union_by_name(
        run_jobs_concurrently(
            scope.sources.spark,
            classify_voice_calls,
            partial(scope.classified, CHAT),
            classify_blasts,
        )
    )
    return summarise(
        with_columns(log, **connections.NO_RESPONSE_DEFAULTS),
        *_ATTEMPT_MEASURES,
        *([calls.LATEST_CALL_CODES, calls.LATEST_CONNECTED_CALL] if details else []),
        *([outcomes.PROMISE_DATES] if scope.policy.response_aware else []),
    )


def queue_events(scope: StagedScope, details: bool) -> DataFrame:
    """Return the events that need a queue id lookup, enriched with their queue attributes.

    These are responses, sent messages, prior attempts and calling days. They are unioned first so that
    they share one join.
    """

    def build_events() -> DataFrame:
        response_events = with_columns(
            scope.dated_responses,
            channel_no=str(VOICE.number),
            queue_id=VOICE.queue_column,
        )
        messages = chats.with_chat_state(scope.attempts(CHAT))
        messages = (
            match_rules(messages, CHAT, scope.vocabulary.rules) if details else messages
        )
        return union_by_name([response_events, messages, scope.prior_attempts])

    events = lookup_join(
        union_by_name(scope.together(build_events, lambda: scope.calling_days)),
        scope.queues,
        responses.QUEUE_KEYS,
    )
    events = with_columns(
        events, responded="has_paid IS NOT NULL", disposition=timeline.DAY_OUTCOME
    )
    events = prior.with_prior_outcome(events, scope.vocabulary.labels)
    return (
        chats.with_chat_labels(events, scope.vocabulary.labels) if details else events
    )


def build_account_features(
    scope: Scope,
    *extra_features: DataFrame,
    transcripts: bool = True,
    details: bool = True,
) -> DataFrame:
    """Build one row of features per report account. Missing features are null, including counts.

    Payments, attempts, chat lines and queue attributes are aggregated and checkpointed by concurrent
    jobs. The results are merged in the ``queue_events`` aggregation, along with the ``extra_features``,
    which must have one row per loan. The job fails if any has duplicate rows for one of the report's loans.

    If ``transcripts`` is false, chat lines are only counted. ``details`` adds the latest call's codes,
    the latest connected call's summary, and the representative message's label.
    """
    scope = StagedScope.of(scope)

    def build_chat_features() -> DataFrame:
        if transcripts:
            return scope.transcripts
        return aggregate(scope.customer_lines, ["loanmstid"], line_count="count(*)")

    def materialise(build_df: Callable[[], DataFrame]) -> DataFrame:
        return checkpoint(build_df().drop(*_UNUSED_COLUMNS))

    events, accounts, *features = scope.classifying(
        partial(queue_events, scope, details),
        partial(materialise, lambda: scope.accounts_with_payments),
        partial(materialise, lambda: build_attempt_features(scope, details)),
        partial(materialise, build_chat_features),
    )
    label_measures = (
        [chats.REPRESENTATIVE_CHAT_LABEL.only(_SENT_MESSAGE)] if details else []
    )
    accounts = enrich_with_measures(
        accounts,
        "loanmstid",
        events,
        *_QUEUE_EVENT_MEASURES,
        *label_measures,
        features=[*features, *extra_features],
    )
    return with_columns(
        connections.with_response_connections(calls.with_call_responses(accounts)),
        calling_date="greatest(voice_date, blast_date)",
        last_call_duration=f"if(last_connected_channel <> '{CHAT.name}', last_call_duration, NULL)",
    )


def account_master(scope: Scope, *extra_features: DataFrame) -> DataFrame:
    """Return the account state features from ``build_account_features``, without intermediate columns."""
    is_failed_call = "contains(lower(call_code), 'failed') OR contains(lower(call_code), 'congestion')"
    features = build_account_features(scope, *extra_features).drop(
        *_UNUSED_COLUMNS, "line_count", "outcome_by_day"
    )
    return with_columns(
        features, call_code=f"if({is_failed_call}, 'NO ANSWER', call_code)"
    )


def build_communication_summary(scope: Scope) -> DataFrame:
    """Return every base account with its best outcome and its activity on each channel."""
    log, accounts = scope.together(
        partial(activity_log, scope), lambda: scope.base_accounts
    )
    activity = summarise(
        log,
        outcomes.BEST_OUTCOME.only("is_attempt"),
        *(outcomes.channel_activity_measure(channel) for channel in CHANNELS),
    )
    return enrich(accounts, "loanmstid", [activity])
