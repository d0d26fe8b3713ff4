"""Settlement deal status per account at the end of a period."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from duesight.errors import MissingTableError
from duesight.operators import settlements
from duesight.plans.scope import Scope
from duesight.sources.schemas import LOANS, SETTLEMENT_DEALS

logger = logging.getLogger(__name__)


def get_account_deals(scope: Scope) -> DataFrame:
    """Return ``dealid``, ``deal_date``, ``deal_channel`` and ``deal_status`` per ``disbursementid`` with a deal.

    The deal register is the source of truth. If that table is missing, deals are inferred from contact
    attempts in the period, with a lookback to cover earlier deals that could still be valid.
    """
    end_date = scope.period.end
    try:
        register = scope.rows(SETTLEMENT_DEALS)
    except MissingTableError as error:
        logger.warning(
            "going on without a register, so deals are read from the contact logs: %s",
            error,
        )
        start_date = min(
            scope.period.start, end_date - timedelta(settlements.DEAL_VALIDITY_DAYS)
        )
        attempts = Scope(
            scope.sources, scope.request.over(start_date, end_date), scope.vocabulary
        ).attempt_log()
        return scope.cohort.join(
            settlements.infer_deals_from_attempts(attempts, end_date), "loanmstid"
        ).drop("loanmstid")
    return settlements.get_registered_deals(register, scope.rows(LOANS), end_date)
