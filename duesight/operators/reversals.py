"""Match each reversal to the payment that it cancels.

For a given loan and amount, this is a bracket-matching problem. The running count of receipts minus
reversals gives each row its nesting ``level``. Within a level the two alternate, so matching rows are
adjacent. Both steps are running aggregates, with hot keys split by time range to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.ordering import lowest
from duesight.operators.relational import (
    all_not_null,
    with_columns,
    project,
    union_by_name,
)
from duesight.operators.sequences import SkewAwareWindow, find_hot_keys
from duesight.session import checkpoint

_MATCH_KEYS = ["bankmstid", "loanmstid", "amount"]
_IS_USABLE = f"{all_not_null('bankmstid', 'loanmstid', 'collecteddate', 'collectedamt')} AND collectedamt <> 0"


def pair_reversals(payments: DataFrame) -> DataFrame:
    """Add each payment's ``state`` and ``partner_time``, the timestamp of its matching row.

    A negative amount cancels the latest earlier unreversed receipt with the same bank, loan and absolute
    amount. Matched rows are marked 'reversal' and 'reversed'; otherwise they are 'unmatched' and 'standing'.
    Timestamp ties sort receipts first, then by lowest account number. Rows with a null bank, loan, timestamp
    or amount, or an amount of 0, are 'unusable'. Duplicate rows are counted separately.
    """
    valid_payments = with_columns(
        payments.filter(_IS_USABLE),
        amount="abs(collectedamt)",
        is_reversal="collectedamt < 0",
    )
    hot_key_predicate = find_hot_keys(valid_payments, _MATCH_KEYS)
    window = SkewAwareWindow(
        _MATCH_KEYS,
        "collecteddate",
        hot_key_predicate,
        ["is_reversal", lowest("disbursementid")],
    )
    running_counts = window.before(
        valid_payments, open=("sum", "if(is_reversal, -1, 1)")
    )
    with_level = with_columns(running_counts, level="if(is_reversal, open, open + 1)")

    # Checkpoint when there are hot keys, since each time-sliced window step reads its input twice.
    level_window = SkewAwareWindow(
        [*_MATCH_KEYS, "level"], "collecteddate", hot_key_predicate, ["is_reversal"]
    )
    paired = level_window.before(
        checkpoint(with_level) if hot_key_predicate else with_level,
        previous=("max", "collecteddate"),
    )
    paired = level_window.after(paired, next=("min", "collecteddate"))
    classified = project(
        paired,
        *payments.columns,
        state="""CASE WHEN is_reversal THEN nvl2(previous, 'reversal', 'unmatched')
                      ELSE nvl2(next, 'reversed', 'standing') END""",
        partner_time="if(is_reversal, previous, next)",
    )
    return union_by_name(
        [
            classified,
            with_columns(payments.filter(f"NOT ({_IS_USABLE})"), state="'unusable'"),
        ]
    )
