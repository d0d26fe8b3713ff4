"""Business definitions for source table values, expressed as SQL predicates."""

from duesight.functions.values import one_of

# Response statuses by category. Matching is exact.
PAID_STATUSES = ("Already Paid", "Claim_Expired")
DENIED_STATUSES = ("Denied",)
PROMISE_STATUSES = ("Pending", "Fulfilled", "Broken", "Partially Paid")
VOID_STATUSES = ("", "Terminated")

# Placeholder values that uploads use for a missing phone number.
PLACEHOLDER_MOBILES = ("0", "nan")

IS_PAID = one_of("status", PAID_STATUSES)
IS_DENIED = one_of("status", DENIED_STATUSES)
IS_PROMISE = one_of("status", PROMISE_STATUSES)
IS_VALID_RESPONSE = f"NOT {one_of('status', VOID_STATUSES)}"

HAS_USABLE_MOBILE = (
    f"(mobileno IS NOT NULL AND NOT {one_of('mobileno', PLACEHOLDER_MOBILES)})"
)
IS_CUSTOMER_LINE = "NOT (assignedto <=> 'System')"
HAS_RECORDING = "coalesce(octet_length(recording) > 1, false)"
