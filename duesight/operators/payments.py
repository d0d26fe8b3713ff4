"""Payment totals per account, and whether they cover an instalment."""

from __future__ import annotations

from duesight.functions.dates import day_of
from duesight.functions.ordering import first_by, desc_time_key
from duesight.functions.values import MONEY_TOTAL_TYPE
from duesight.operators.relational import Measure

# Latest payment, with timestamp ties broken by the lowest amount.
_LAST_PAYMENT = first_by([desc_time_key("collecteddate")], ["collectedamt"])
LAST_AMOUNT = f"{_LAST_PAYMENT}.collectedamt"

# Latest payment and total collected. Expects dated payments; the total is null only if there are none.
PAYMENT_TOTALS = Measure(
    aggregates={
        "last_payment": _LAST_PAYMENT,
        "paid_at": "max(collecteddate)",
        "paid": "sum(collectedamt)",
    },
    outputs={
        "last_collected_amount": "last_payment.collectedamt",
        "last_collection_date": day_of("paid_at"),
        "total_collected": f"CAST(if(paid_at IS NULL, NULL, coalesce(paid, 0)) AS {MONEY_TOTAL_TYPE})",
    },
)

_COVERS_INSTALMENT = "coalesce(total_collected, 0) >= emiamount"

# Expects accounts with payment totals. Both columns are amounts, and are 0 unless an instalment is covered.
RESOLUTION = {
    "collection_ge_emi": f"if({_COVERS_INSTALMENT}, coalesce(total_collected, 0), 0)",
    "resolve_pos": f"if({_COVERS_INSTALMENT}, emiamount, 0)",
}
