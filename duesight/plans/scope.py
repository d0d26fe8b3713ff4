"""DataFrames shared by all parts of a report request."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from duesight.errors import MissingTableError
from duesight.functions.terms import IS_VALID_RESPONSE
from duesight.operators import accounts, chats, dispositions, prior, responses, timeline
from duesight.operators.attempts import CHANNELS, CHAT, VOICE, Channel, attempts
from duesight.operators.lanes import KeySalting, can_broadcast_keys
from duesight.operators.payments import PAYMENT_TOTALS
from duesight.operators.relational import (
    aggregate,
    with_columns,
    lookup_join,
    union_by_name,
    summarise,
)
from duesight.request import Period, ReportRequest
from duesight.rules.vocabulary import Vocabulary
from duesight.session import (
    checkpoint,
    computed_once,
    run_jobs_concurrently,
    shared_property,
)
from duesight.sources import schemas
from duesight.sources.tables import Sources, create_empty_df

logger = logging.getLogger(__name__)


class Scope:
    """A request-scoped view of the sources. Each lazy DataFrame is planned once and shared across threads.

    Logs are filtered by bank and period here, but not yet by cohort. Per-loan results are
    aggregated to one row per loan before joining the cohort, so the rows of a hot key, such as a
    loan stuck in the dialler, are never shuffled to a single partition.
    """

    def __init__(
        self,
        sources: Sources,
        request: ReportRequest,
        vocabulary: Vocabulary | None = None,
    ) -> None:
        self.sources = sources
        self.request = request
        self.period = request.period
        self.policy = request.policy
        self.vocabulary = vocabulary or Vocabulary(sources)

    def rows(self, table: schemas.TableSpec, period: Period | None = None) -> DataFrame:
        """Read a table filtered to the request's bank and to ``period`` (default: the request's period)."""
        return self._read(table, period or self.period)

    @computed_once
    def _read(self, table: schemas.TableSpec, period: Period) -> DataFrame:
        df = self.sources.read_scope(table, self.request.bank, period)
        return checkpoint(df) if self.sources.read_once else df

    def together(self, *builders: Callable[[], object]) -> list:
        """Run ``builders`` concurrently while building the cohort, and return their results."""
        return run_jobs_concurrently(
            self.sources.spark, *builders, lambda: self.cohort
        )[: len(builders)]

    def classifying(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run ``builders`` as in ``together``, loading the vocabulary while they open their logs."""
        loaders = (lambda: self.vocabulary.labels, lambda: self.vocabulary.rules)
        return self.together(*loaders, *builders)[len(loaders) :]

    @shared_property
    def cohort(self) -> DataFrame:
        """One loan per account with a live upload in the period."""
        return accounts.cohort(
            self.rows(schemas.LIVE_UPLOADS), self.rows(schemas.LOANS)
        )

    @shared_property
    def cohort_is_small(self) -> bool:
        """Whether the cohort can be broadcast, using the bank's loans as an upper bound on its size."""
        return can_broadcast_keys(self.rows(schemas.LOANS))

    def in_cohort(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the cohort. It must have a bounded number of rows per loan."""
        return df.join(self.cohort, "loanmstid", "left_semi")

    def cohort_events(
        self, events_df: DataFrame, log_df: DataFrame | None = None
    ) -> DataFrame:
        """Filter an event log, which may be heavily skewed by loan, to the cohort.

        A small cohort is broadcast to filter before any shuffle; a large one is joined with ``KeySalting``.
        If ``events_df`` is expensive to compute, pass its source as ``log_df`` to detect hot keys there.
        """
        if self.cohort_is_small:
            return events_df.join(
                self.cohort.hint("broadcast"), "loanmstid", "left_semi"
            )
        return KeySalting.of(
            events_df if log_df is None else log_df, "loanmstid"
        ).among(events_df, self.cohort)

    @shared_property
    def reconciled_accounts(self) -> DataFrame:
        """All uploaded accounts with their latest snapshot and loan, including those outside the cohort."""
        tables = (schemas.LIVE_UPLOADS, schemas.ARCHIVED_UPLOADS, schemas.LOANS)
        return accounts.reconcile_accounts(*map(self.rows, tables))

    @shared_property
    def base_accounts(self) -> DataFrame:
        """One current row per cohort account."""
        return accounts.base_accounts(self.reconciled_accounts)

    @shared_property
    def report_accounts(self) -> DataFrame:
        """The base accounts with a usable mobile number."""
        return accounts.filter_contactable(self.base_accounts)

    def log(self, channel: Channel) -> DataFrame:
        """Return a channel's raw log, with chat replies inferred if the policy enables it."""
        log_df = self.rows(channel.table)
        if channel is not CHAT or not self.policy.infer_replies:
            return log_df
        last_lines_df = aggregate(
            self.customer_lines, ["loanmstid"], last_line="max(messagedate)"
        )
        return with_columns(
            lookup_join(log_df, last_lines_df, ["loanmstid"]),
            received_after_send="received_after_send OR last_line > createddate",
        )

    @computed_once
    def attempts(self, *channels: Channel) -> DataFrame:
        """Union the unclassified attempts on ``channels``."""
        return union_by_name(
            attempts(self.log(channel), channel) for channel in channels
        )

    @computed_once
    def classified(self, channel: Channel) -> DataFrame:
        """Classify a channel's attempts, using responses if the policy is response-aware."""
        if self.policy.response_aware and channel is CHAT:
            messages_df = self.with_chat_flags(self.attempts(CHAT))
            return dispositions.classify_answered_messages(messages_df, self.vocabulary)
        classified_df = dispositions.classify(
            self.attempts(channel), channel, self.vocabulary
        )
        if self.policy.response_aware and channel is VOICE:
            return dispositions.relabel_dated_voice_promises(
                classified_df, self.voice_flags, self.vocabulary.labels
            )
        return classified_df

    def attempt_log(self, channels: Sequence[Channel] = CHANNELS) -> DataFrame:
        """Union the classified attempts on ``channels``."""
        return union_by_name(
            self.classifying(
                *(partial(self.classified, channel) for channel in channels)
            )
        )

    @shared_property
    def responses(self) -> DataFrame:
        """The bank's valid responses across all dates, or an empty DataFrame if the table is missing."""
        try:
            return self.rows(schemas.RESPONSES).filter(IS_VALID_RESPONSE)
        except MissingTableError as error:
            logger.warning(
                "going on without responses, so no promise is counted: %s", error
            )
            return create_empty_df(self.sources.spark, schemas.RESPONSES)

    @shared_property
    def response_flags(self) -> DataFrame:
        """Response flags per voice or chat queue id."""
        return responses.response_flags(self.responses)

    @shared_property
    def _calls_and_answers(self) -> DataFrame:
        return responses.union_calls_and_responses(self.attempts(VOICE), self.responses)

    @shared_property
    def _queue_lanes(self) -> KeySalting | None:
        return (
            None
            if self.cohort_is_small
            else KeySalting.of(self._calls_and_answers, "queue_id")
        )

    @shared_property
    def queue_facts(self) -> DataFrame:
        """Response flags per voice queue id, and whether they can be trusted given the cohort's calls.

        If the cohort join requires a shuffle, only calls with a response are shuffled for it.
        """
        log_df, responses_df = self.together(
            lambda: self.attempts(VOICE), lambda: self.responses
        )
        salting = self._queue_lanes
        calls_df = (
            responses.filter_calls_with_responses(self._calls_and_answers, salting)
            if salting
            else log_df
        )
        calls_df = self.cohort_events(calls_df, log_df)
        return responses.queue_facts(
            responses_df, calls_df, self.policy.trusted_call_seconds
        )

    @shared_property
    def voice_flags(self) -> DataFrame:
        """Response flags for voice queue ids whose call was long enough to be trusted."""
        return responses.get_trusted_call_flags(self.queue_facts)

    @shared_property
    def chat_flags(self) -> DataFrame:
        """Response flags for chat queue ids."""
        return responses.filter_by_channel(self.response_flags, CHAT)

    def with_chat_flags(self, messages_df: DataFrame) -> DataFrame:
        """Add the chat response flags to ``messages_df``."""
        return responses.with_response_flags(messages_df, self.chat_flags)

    @shared_property
    def dated_responses(self) -> DataFrame:
        """Valid responses with a timestamp in the period."""
        return self.responses.filter(self.period.holds("responsedatetime"))

    @shared_property
    def period_responses(self) -> DataFrame:
        """The ``dated_responses``, excluding those from calls too short to be trusted."""
        return responses.drop_short_call_responses(
            self.dated_responses, self.queue_facts, self._queue_lanes
        )

    @shared_property
    def customer_lines(self) -> DataFrame:
        """Chat messages sent by customers in the period."""
        return chats.customer_lines(self.rows(schemas.CHAT_MESSAGES))

    @shared_property
    def transcripts(self) -> DataFrame:
        """Customer messages concatenated into one transcript per cohort loan."""
        (lines_df,) = self.together(lambda: self.customer_lines)
        return chats.transcripts(self.cohort_events(lines_df))

    @shared_property
    def cohort_payments(self) -> DataFrame:
        """Payments on cohort loans in the period."""
        (payments_df,) = self.together(lambda: self.rows(schemas.PAYMENTS))
        return self.cohort_events(payments_df)

    @shared_property
    def account_payments(self) -> DataFrame:
        """Payment totals for cohort loans, grouped by the account number on the payment records."""
        return summarise(self.cohort_payments, PAYMENT_TOTALS, keys=["disbursementid"])

    @shared_property
    def accounts_with_payments(self) -> DataFrame:
        """Report accounts with their payment totals.

        Joined while both sides are still partitioned by account, since all other joins are by loan.
        """
        return self.report_accounts.join(
            self.account_payments.hint("merge"), "disbursementid", "left"
        )

    @shared_property
    def prior_calls(self) -> DataFrame:
        """Voice calls from allowed campaigns in the prior period."""
        return prior.prior_calls(
            self.rows(schemas.VOICE_CALLS, self.period.prior), self.policy
        )

    @shared_property
    def prior_messages(self) -> DataFrame:
        """Messages sent by allowed campaigns in the prior period."""
        return prior.prior_messages(
            self.rows(schemas.CHAT_SENDS, self.period.prior), self.policy
        )

    @shared_property
    def prior_attempts(self) -> DataFrame:
        """Attempts in the prior period, with outcomes derived from their text."""
        return prior.get_text_outcomes(
            self.prior_calls, self.prior_messages, self.vocabulary.rules, self.policy
        )

    @shared_property
    def prior_outcomes(self) -> DataFrame:
        """The best outcome per loan in the prior period."""
        attempts_df, flags_df = self.classifying(
            lambda: self.prior_attempts, lambda: self.response_flags
        )
        df = prior.with_prior_outcome(
            lookup_join(attempts_df, flags_df, responses.QUEUE_KEYS),
            self.vocabulary.labels,
        )
        return summarise(df, prior.PRIOR_BEST_OUTCOME)

    @shared_property
    def cohort_calls(self) -> DataFrame:
        """The cohort's classified voice calls."""
        return self.cohort_events(self.attempt_log([VOICE]), self.attempts(VOICE))

    @shared_property
    def daily_outcomes(self) -> DataFrame:
        """One voice outcome per cohort loan and call date."""
        return timeline.daily_outcomes(self.cohort_calls)
