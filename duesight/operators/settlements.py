"""Settlement deals, which take precedence over the outcome of ordinary contact attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.ordering import (
    first_by,
    desc_int_key,
    desc_time_key,
    true_first_key,
)
from duesight.functions.values import literal
from duesight.operators.attempts import LATEST_ATTEMPT_ORDER, channel_name
from duesight.operators.calls import mentions_promise
from duesight.operators.dispositions import RANKED_AS_DENIED
from duesight.operators.relational import aggregate, with_columns, project

# The outcome reported for a loan with an active deal, and how long an inferred deal is valid once agreed.
SETTLEMENT_LABEL = "Settlement"
SETTLEMENT_RANK = 2.0
SETTLEMENT_CATEGORY = "Positive"
DEAL_VALIDITY_DAYS = 15
# The channel reported for a deal from the register.
REGISTER_CHANNEL = "Register"

_IS_SETTLEMENT_AGREED = f"""connected_flag = 1 AND NOT {RANKED_AS_DENIED}
              AND contains(match_folded, 'SETTLEMENT') AND {mentions_promise('match_folded')}"""


def get_registered_deals(
    register: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's latest deal and its ``deal_status`` as of a date, preferring active deals.

    A deal may reference any of the account's ``loans``. It is active from its agreed date through its
    valid-until date (inclusive), if it has one, but not on or after its withdrawal date.
    """
    as_of_literal = literal(as_of)
    deals = with_columns(
        register.filter(f"{day_of('agreeddate')} <= {as_of_literal}"),
        status=f"""CASE WHEN {day_of('withdrawndate')} <= {as_of_literal} THEN 'withdrawn'
                        WHEN {day_of('validuntildate')} < {as_of_literal} THEN 'expired' ELSE 'active' END""",
    )
    sort_keys = [
        true_first_key("status = 'active'"),
        desc_time_key("agreeddate"),
        desc_int_key("dealid"),
    ]
    per_loan = aggregate(
        deals,
        ["loanmstid"],
        deal=first_by(sort_keys, ["dealid", "agreeddate", "status"]),
    )
    return project(
        aggregate(
            per_loan.join(loans, "loanmstid"), ["disbursementid"], deal="min(deal)"
        ),
        "disbursementid",
        "deal.dealid",
        deal_date=day_of("deal.agreeddate"),
        deal_channel=literal(REGISTER_CHANNEL),
        deal_status="deal.status",
    )


def infer_deals_from_attempts(
    attempts: DataFrame, as_of: date, validity_days: int = DEAL_VALIDITY_DAYS
) -> DataFrame:
    """Infer each loan's latest deal and its ``deal_status`` as of a date from classified attempts.

    A deal is agreed when a customer promises a settlement on a connected attempt, and withdrawn if they
    refuse to pay afterwards. A later agreement starts a new deal.
    """
    per_loan = aggregate(
        attempts.filter(f"{day_of('createddate')} <= {literal(as_of)}"),
        ["loanmstid"],
        deal=first_by(
            [LATEST_ATTEMPT_ORDER, "channel_no", "createddate"],
            [],
            where=_IS_SETTLEMENT_AGREED,
        ),
        last_refusal=f"max(if({RANKED_AS_DENIED}, createddate, NULL))",
    )
    agreed_date = day_of("deal.createddate")
    return project(
        per_loan.filter("deal IS NOT NULL"),
        "loanmstid",
        dealid="CAST(NULL AS BIGINT)",
        deal_date=agreed_date,
        deal_channel=channel_name("deal.channel_no"),
        deal_status=f"""CASE WHEN last_refusal > deal.createddate THEN 'withdrawn'
                             WHEN date_add({agreed_date}, {validity_days}) < {literal(as_of)} THEN 'expired'
                             ELSE 'active' END""",
    )


def override_outcomes(accounts: DataFrame) -> DataFrame:
    """Add each account's final outcome, where an active deal overrides the best outcome.

    ``accounts`` must have the best outcome columns and the ``deal_status`` from ``get_registered_deals``
    or ``infer_deals_from_attempts``. Accounts without a deal get the status 'none'.
    """
    has_active_deal = "deal_status <=> 'active'"
    return with_columns(
        accounts,
        deal_status="coalesce(deal_status, 'none')",
        overridden=has_active_deal,
        final_disposition=f"if({has_active_deal}, {literal(SETTLEMENT_LABEL)}, best_disposition)",
        final_rank=f"if({has_active_deal}, {literal(SETTLEMENT_RANK)}, best_rank)",
        final_category=f"if({has_active_deal}, {literal(SETTLEMENT_CATEGORY)}, best_category)",
    )
