"""The standard vocabulary of collection outcomes, for sources without rule tables of their own.

``build_standard_tables`` returns it in the schemas of those tables, so it also serves as a
template for a lender's custom vocabulary.
"""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duesight.rules.vocabulary import Vocabulary
from duesight.sources.schemas import ALIASES, RANKING, RULES, TableSpec
from duesight.sources.tables import FrameSources

# Dispositions as (rank, category, labels), ordered from best to worst.
# Labels are matched case-insensitively and displayed as written here.
DISPOSITION_RANKING = (
    (
        1,
        "Positive",
        (
            "Pay Later",
            "Pay Later Next Month",
            "PTP Date",
            "Promise to Pay",
            "PTP",
            "PTP - WhatsApp",
            "PTP Whatsapp - Free Text",
            "PTP (Promise to Pay)",
            "PTP - Token Amount",
            "Pending",
            "promise_to_pay",
            "Positive",
            "Confirmed",
            "Confirmation",
            "PTP (Promise to Pay) - Settlement",
            "ಪಾವತಿಸುವ ಭರವಸೆ",
            "Due Date Payment Intended",
            "No Early Payment",
        ),
    ),
    (2, "Positive", ("Want Settlement", "Settlement Offer", "Settlement", "Settled")),
    (
        3,
        "Positive",
        ("Follow up", "Follow-up Required", "Call Back", "Payment Arrangement"),
    ),
    (4, "Positive", ("Field Visit",)),
    (5, "Positive", ("Financial Hardship", "financial_hardship", "Payment Difficulty")),
    (5.9, "Positive", ("Answered", "Blaster Completed", "Family/Third Party")),
    (6, "Negative", ("Paid", "On call Paid", "Already Paid", "Allready Paid")),
    (
        7,
        "Positive",
        (
            "Denied",
            "Denial",
            "Refused",
            "Refuse to Pay",
            "Refused to pay",
            "Not Ready to Pay",
        ),
    ),
    (
        7,
        "Negative",
        (
            "Dispute",
            "Confusion",
            "Insurance Dispute",
            "Insurance Concern/Issue",
            "Insurance Claim Issue",
            "Payment Dispute",
            "Complaint/Escalation",
            "Account Issue",
            "Fraud/Cheating",
            "DNC_REQUEST",
            "Negative",
        ),
    ),
    (
        8,
        "Negative",
        (
            "Wrong Contact",
            "Wrong Number",
            "Wrong Contact Number",
            "Invalid number format",
            "Invalid / Out of Context",
            "Death case",
            "Deceased",
        ),
    ),
    (
        9,
        "Not Categorized",
        (
            "Other",
            "Other Services",
            "Payment Issue",
            "Collection Officer Missing",
            "Health / Family Issue",
            "Family Issue",
            "Inquiry",
            "Payment Inquiry",
            "Overdue Inquiry",
            "Greeting/Confirmation",
            "Contact Verification",
            "No Request",
            "Unclear Intent",
            "Service Request",
            "health_family_issue",
            "Not Categorized",
            "ಕட்டணப் பிரச்சினை",
            "Noisy Env",
            "Call too short for categorization",
            "Insufficient Call Duration",
            "Neutral",
        ),
    ),
    (
        10,
        "Not Contactable",
        (
            "Language not communicable",
            "Language Barrier",
            "Unaware / Communication Issue",
            "Unaware",
            "Communication Issue",
            "unaware_communication_issue",
            "No Communication",
            "Speaking To Someone Else",
            "Not Contactable",
        ),
    ),
    (10.9, "Positive", ("No Response",)),
    (
        11,
        "Not Contactable",
        (
            "Call Disconnected",
            "Disconnected tone",
            "Hang Up / No Response",
            "Hang Up by Customer",
            "Hang Up",
            "Call Rejected",
            "Hangup",
        ),
    ),
    (
        12,
        "Not Contactable",
        (
            "Ringing No Response/Call Waiting",
            "Network Congestion",
            "BUSY",
            "CONGESTION",
        ),
    ),
    (13, "Not Contactable", ("NO ANSWER", "Only Ringing", "User alerting, no answer")),
    (
        14,
        "Not Contactable",
        (
            "Number Does Not Exist",
            "Switched off/Not Reachable",
            "Switched Off",
            "User Out Of Coverage",
            "Out Of Service",
            "Incoming Not Available",
            "Not Reachable / Out of Network",
            "FAILED",
        ),
    ),
    (15, "Calling Pending", ("Calling Pending",)),
)

# Maps each canonical label to the aliases that are displayed and ranked as that label.
LABEL_ALIASES = {
    "Follow-up Required": (
        "Promise to Pay",
        "PTP",
        "PTP (Promise to Pay)",
        "PTP - Token Amount",
        "PTP - Settlement",
        "PTP (Promise to Pay) - Settlement",
        "Pending",
        "promise_to_pay",
        "Call Back",
        "Callback",
        "Follow up",
    ),
    "Pay Later Next Month": ("Pay Later Next Month",),
    "Denied": ("Refused to pay", "Refuse to Pay", "Refused", "Denial"),
    "Payment Dispute": ("Dispute",),
    "Settlement": ("Settlement",),
    "No Response": ("Answered", "Blaster Completed"),
    "Hang Up": ("Hang Up / No Response",),
    "Communication Issue": ("Unaware / Communication Issue",),
    "Other": (
        "Collection Officer Missing",
        "Noisy Env",
        "Call too short for categorization",
        "Insufficient Call Duration",
        "Neutral",
        "Invalid / Out of Context",
        "DNC_REQUEST",
    ),
    "Network Congestion": ("04_NetworkCongestion", "Network Congestion"),
    "Number Does Not Exist": (
        "09_NoDoesNotExist",
        "No Does Not Exist",
        "Number Does Not Exist",
    ),
    "Only Ringing": ("10_OnlyRinging", "Only Ringing"),
    "Switched Off": ("08_SwitchedOff", "Switched Off"),
    "Speaking To Someone Else": (
        "01_SpeakingToSomeoneElse",
        "Speaking To Someone Else",
    ),
    "User Out Of Coverage": (
        "05_UserOutOffCoverage",
        "User Out Off Coverage",
        "User Out Of Coverage",
    ),
    "Call Rejected": ("03_CallRejected", "Call Rejected"),
    "Out Of Service": ("06_OutOfService", "Out Of Service"),
    "Incoming Not Available": ("07_IncomingNotAvailable", "Incoming Not Available"),
    "Busy": ("02_Busy",),
    "No Answer": ("FAILED", "CONGESTION", "No Communication"),
    "Wrong Contact": ("Wrong Number", "Wrong Contact Number", "Invalid number format"),
    "Already Paid": ("Paid", "On call Paid", "Allready Paid"),
    "Field Visit": ("Field Visit",),
}


def _rules(
    label: str,
    *,
    contains: tuple[str, ...] = (),
    equals: tuple[str, ...] = (),
    code: tuple[str, ...] = (),
    exact: tuple[str, ...] = (),
    with_any: tuple[str | None, ...] = (None,),
    shorter_than: float | None = None,
) -> list[tuple]:
    """Build the rule rows that map each of the keywords to ``label``."""
    keywords_by_kind = {
        "contains": contains,
        "equals": equals,
        "code": code,
        "exact": exact,
    }
    return [
        (kind, keyword, also_keyword, shorter_than, label)
        for kind, keywords in keywords_by_kind.items()
        for keyword in keywords
        for also_keyword in with_any
    ]


_PROMISE_KEYWORDS = ("PTP", "PROMISE", "PENDING")
_PAYMENT_INTENT_KEYWORDS = (
    *_PROMISE_KEYWORDS,
    "DUE DATE PAYMENT INTENDED",
    "NO EARLY PAYMENT",
    "CONFIRM",
)

# Intent labels emitted by the voice bot.
_INTENTS = (
    "Inquiry",
    "Payment Inquiry",
    "Overdue Inquiry",
    "Payment Difficulty",
    "Payment Arrangement",
    "Greeting/Confirmation",
    "Family/Third Party",
    "Contact Verification",
    "No Request",
    "Unclear Intent",
    "Service Request",
    "Complaint/Escalation",
    "Account Issue",
)

# Call failure codes, in the carriers' original spelling.
_CARRIER_CODES = {
    "NETWORKCONGESTION": "Network Congestion",
    "ONLYRINGING": "Only Ringing",
    "SWITCHEDOFF": "Switched Off",
    "SPEAKINGTOSOMEONEELSE": "Speaking To Someone Else",
    "CALLREJECTED": "Call Rejected",
    "OUTOFSERVICE": "Out Of Service",
    "INCOMINGNOTAVAILABLE": "Incoming Not Available",
    "BUSY": "Busy",
    "NODOESNOTEXIST": "Number Does Not Exist",
    "USEROUTOFFCOVERAGE": "User Out Of Coverage",
}

# Keyword-to-label rules grouped by topic. Topics prefixed with "bot" match the voice bot's tags.
RULES_BY_TOPIC = {
    "silence": _rules("No Response", equals=("",)),
    "blank_call": _rules("No Answer", equals=("",)),
    "blank_blast": _rules("No Communication", equals=("",)),
    "blast_played": _rules("Blaster Completed", contains=("BLASTER COMPLETED",)),
    "paid": _rules("Already Paid", contains=("ALREADY PAID",)),
    "bot_paid": _rules("Already Paid", equals=("ALREADY_PAID",)),
    "mute_call": _rules("Hang Up / No Response", contains=("NO COMM",)),
    "mute_chat": _rules("No Response", contains=("NO COMM",)),
    "refusal": _rules(
        "Refused to pay", contains=("DENIED", "DENIES", "DENIAL", "REFUSED")
    ),
    "bot_refusal": _rules("Refused to pay", equals=("NOT_READY_TO_PAY",)),
    "not_ready": _rules("Refused to pay", contains=("NOT READY TO PAY",)),
    "chat_refusal": _rules("Refused to pay", contains=("DENIED",)),
    "disputes": [
        *_rules("Confusion", contains=("CONFUSION",)),
        *_rules("Payment Dispute", contains=("PAYMENT DISPUTE",)),
        *_rules("Insurance Dispute", contains=("INSURANCE",)),
        *_rules("Dispute", contains=("DISPUTE",)),
    ],
    "follow_up": _rules("Follow-up Required", contains=("FOLLOW_UP_REQUIRED",)),
    "bot_follow_up": _rules("Follow-up Required", equals=("FOLLOW_UP_REQUIRED",)),
    "call_back": _rules("Call Back", contains=("CALL BACK",)),
    "bot_call_back": _rules("Call Back", equals=("CALLBACK", "CALL BACK")),
    "bot_intents": [
        rule for intent in _INTENTS for rule in _rules(intent, equals=(intent.upper(),))
    ],
    "token": _rules(
        "PTP - Token Amount", contains=("TOKEN",), with_any=_PROMISE_KEYWORDS
    ),
    "bot_token": _rules("PTP - Token Amount", contains=("TOKEN_AMOUNT",)),
    "settlement": _rules(
        "PTP (Promise to Pay) - Settlement",
        contains=("SETTLEMENT",),
        with_any=_PROMISE_KEYWORDS,
    ),
    "settlement_code": _rules(
        "PTP - Settlement", contains=("SETTLEMENT",), with_any=_PROMISE_KEYWORDS
    ),
    "brief_settlement": _rules("Other", contains=("SETTLEMENT",), shorter_than=60.0),
    "willing": _rules(
        "PTP",
        contains=("WILL PAY AFTER SOMETIME",),
        equals=("FUTUREPAY", "READY_TO_PAY", "WILLING_TO_PAY"),
    ),
    "promise": _rules("PTP", contains=_PAYMENT_INTENT_KEYWORDS),
    "bot_promise": _rules("PTP", equals=("POSITIVE",)),
    "chat_promise": _rules(
        "PTP Whatsapp - Free Text", contains=_PAYMENT_INTENT_KEYWORDS
    ),
    "wrong_contact": _rules(
        "Wrong Contact", contains=("WRONG CONTACT", "WRONG NUMBER")
    ),
    "bot_wrong_contact": _rules("Wrong Contact", equals=("WRONGNUMBER",)),
    "anything_wrong": _rules("Wrong Contact", contains=("WRONG",)),
    "unaware": _rules(
        "Unaware / Communication Issue",
        contains=("UNAWARE", "COMMUNICATION ISSUE", "LANGUAGE"),
    ),
    "health": _rules("Health / Family Issue", contains=("FAMILY ISSUE", "HEALTH")),
    "officer": _rules(
        "Collection Officer Missing",
        equals=("COLLECTIONOFFICER MISSING", "COLLECTION OFFICER MISSING"),
    ),
    "other": _rules("Other", contains=("OTHER",)),
    "noise": _rules("Noisy Env", contains=("NOISY ENV",)),
    "too_short": _rules(
        "Call too short for categorization",
        contains=("INSUFFICIENT CALL DURATION", "CALL TOO SHORT"),
    ),
    "neutral": _rules("Neutral", equals=("NEUTRAL",)),
    "hang_up": _rules(
        "Hang Up / No Response", contains=("DISCONNECTED", "HANG UP", "HANGUP")
    ),
    "carrier": [
        rule
        for code, label in _CARRIER_CODES.items()
        for rule in _rules(label, code=(code,))
    ],
    "failed": _rules("No Answer", contains=("FAILED", "CONGESTION")),
    "unreachable": _rules(
        "Not Reachable / Out of Network",
        contains=("SWITCHED OFF", "OUT OF SERVICE", "NOT REACHABLE"),
    ),
    "busy": _rules("Busy", contains=("BUSY",)),
    "unanswered": _rules("No Answer", contains=("NO COMM", "ANSWERED")),
    "blast_display": [
        *_rules(
            "Follow-up Required",
            exact=(
                "PTP",
                "Pending",
                "Promise to Pay",
                "PTP (Promise to Pay)",
                "PTP - Token Amount",
                "PTP (Promise to Pay) - Settlement",
                "PTP - Settlement",
                "Call Back",
            ),
        ),
        *_rules("Denied", exact=("Refused to pay", "Refused to Pay")),
        *_rules("Payment Dispute", exact=("Dispute",)),
        *_rules("No Response", exact=("Answered", "ANSWERED", "Blaster Completed")),
        *_rules("Hang Up", exact=("Hang Up / No Response",)),
        *_rules("Communication Issue", exact=("Unaware / Communication Issue",)),
        *_rules("No Answer", exact=("No Communication",)),
    ],
}

# The topics of each rule set, in priority order.
RULE_SETS = {
    "voice_connected": """
        silence paid bot_paid mute_call refusal bot_refusal disputes follow_up bot_call_back
        bot_intents token settlement brief_settlement willing promise bot_promise wrong_contact
        bot_wrong_contact unaware health officer other noise too_short neutral""",
    "voice_unconnected": """
        hang_up carrier failed unreachable busy unanswered refusal not_ready bot_intents token
        settlement promise wrong_contact unaware health other noise too_short blank_call""",
    "chat": """
        paid chat_refusal mute_chat chat_promise disputes wrong_contact unaware health noise
        too_short other hang_up carrier failed busy unreachable""",
    "blast_connected": """
        silence blast_played paid refusal disputes follow_up call_back token settlement
        brief_settlement promise wrong_contact unaware health other""",
    "blast_unconnected": """
        blank_blast hang_up carrier failed unreachable busy unanswered refusal promise
        wrong_contact unaware other""",
    "call_code": """
        silence paid bot_paid refusal bot_refusal disputes follow_up bot_call_back bot_intents
        bot_token settlement_code brief_settlement willing promise bot_promise wrong_contact
        bot_wrong_contact unaware health officer other neutral""",
    "call_category": """
        silence paid bot_paid refusal bot_refusal disputes follow_up bot_call_back bot_intents
        token settlement brief_settlement willing promise bot_promise wrong_contact
        bot_wrong_contact unaware health officer other neutral""",
    "carrier": "carrier",
    "prior_voice": """
        paid bot_paid refusal bot_refusal disputes bot_follow_up bot_call_back bot_intents token
        settlement brief_settlement willing promise bot_promise anything_wrong unaware health
        officer other noise too_short neutral""",
    "blast_display": "blast_display",
}


def build_standard_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the standard rule, alias and ranking tables, keyed by table name."""
    rules = [
        (rule_set, *rule)
        for rule_set, topics in RULE_SETS.items()
        for rule in chain.from_iterable(
            RULES_BY_TOPIC[topic] for topic in topics.split()
        )
    ]
    aliases = [
        (alias, label, label)
        for label, label_aliases in LABEL_ALIASES.items()
        for alias in label_aliases
    ]
    ranking = [
        (label, float(rank), category)
        for rank, category, labels in DISPOSITION_RANKING
        for label in labels
    ]

    def create_numbered_df(table: TableSpec, rows: list[tuple]) -> DataFrame:
        records = [
            dict(zip(table.columns, (n, *row))) for n, row in enumerate(rows, start=1)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records), table.schema)

    rows_by_table = {RULES: rules, ALIASES: aliases, RANKING: ranking}
    return {
        table.name: create_numbered_df(table, rows)
        for table, rows in rows_by_table.items()
    }


def standard_vocabulary(spark: SparkSession) -> Vocabulary:
    """Return the standard vocabulary, for use with a ``Scope`` or ``generate_report``."""
    return Vocabulary(FrameSources(spark, build_standard_tables(spark)))
