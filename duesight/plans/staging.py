"""A scope that checkpoints its most reused DataFrames, for jobs that use nearly all of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.terms import HAS_USABLE_MOBILE
from duesight.operators import accounts, responses, timeline
from duesight.operators.lanes import get_max_broadcast_keys
from duesight.operators.payments import PAYMENT_TOTALS
from duesight.operators.relational import (
    Measure,
    enrich_with_measures,
    project,
    union_by_name,
    summarise,
)
from duesight.plans.scope import Scope
from duesight.quality.checks import key_checksum
from duesight.session import checkpoint, checkpoint_with_metrics, shared_property

# Queue id of a day's latest call. When timestamps tie, a null queue id has the lowest priority.
_LATEST_QUEUE = Measure(
    {"newest": "max(struct(time, queue_id))"}, {"queue_id": "newest.queue_id"}
)


class StagedScope(Scope):
    """Checkpoints the accounts and the call and response aggregates per day and per queue id."""

    @classmethod
    def of(cls, scope: Scope) -> StagedScope:
        """Return a staged version of ``scope`` that reuses its cached source reads."""
        if isinstance(scope, cls):
            return scope
        staged = cls(scope.sources, scope.request, scope.vocabulary)
        staged._read = scope._read
        return staged

    @shared_property
    def _observed_accounts(self) -> tuple[DataFrame, dict[str, int]]:
        checksum_exprs = key_checksum("disbursementid", where=HAS_USABLE_MOBILE)
        accounts_df = accounts.base_accounts(self.reconciled_accounts)
        return checkpoint_with_metrics(accounts_df, loans="count(*)", **checksum_exprs)

    @property
    def base_accounts(self) -> DataFrame:
        return self._observed_accounts[0]

    @property
    def report_tally(self) -> dict[str, int]:
        """The ``key_checksum`` metrics for ``report_accounts``."""
        return self._observed_accounts[1]

    @shared_property
    def cohort(self) -> DataFrame:
        return self.base_accounts.select("loanmstid", "disbursementid")

    @shared_property
    def cohort_is_small(self) -> bool:
        return self._observed_accounts[1]["loans"] <= get_max_broadcast_keys(
            self.sources.spark
        )

    @shared_property
    def accounts_with_payments(self) -> DataFrame:
        payments_df = self.cohort_payments
        return enrich_with_measures(
            self.report_accounts, "disbursementid", payments_df, PAYMENT_TOTALS
        )

    @shared_property
    def _call_groups(self) -> DataFrame:
        """Aggregates for the cohort's call dates and for queue ids with a response or redial, in one shuffle."""
        calls, replies = self.together(
            lambda: self.cohort_calls,
            lambda: responses.explode_by_queue(self.responses),
        )
        call_aggs = (
            timeline.LAST_CALL,
            _LATEST_QUEUE,
            responses.call_trust_measure(self.policy.trusted_call_seconds),
        )
        grouped_df = summarise(
            union_by_name(
                [
                    timeline.explode_call_groups(calls),
                    project(replies, "*", subject="queue_id"),
                ]
            ),
            responses.RESPONSE_FLAGS,
            *(measure.only("status IS NULL") for measure in call_aggs),
            keys=[*timeline.CALL_GROUP_KEYS, "channel_no"],
        )
        return checkpoint(
            grouped_df.filter(f"{timeline.IS_DAY_OR_REDIALLED} OR has_paid IS NOT NULL")
        )

    @shared_property
    def calling_days(self) -> DataFrame:
        """One row per cohort loan and call date, with ``last_call`` and the latest call's queue id."""
        return timeline.calling_days(self._call_groups, *responses.QUEUE_KEYS)

    @shared_property
    def queues(self) -> DataFrame:
        """The response flags, trust flag and maximum label for each queue id with a response or redial."""
        flag_columns = responses.RESPONSE_FLAGS.columns
        return timeline.get_queue_labels(
            self._call_groups, "channel_no", *flag_columns, "trusted"
        )
