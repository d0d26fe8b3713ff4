"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

from dataclasses import dataclass

from duesight.llm.span_expressions import let, find_matches

_DIGITS = "regexp_replace(match.value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(
    transform(
        split(reverse(digits), ''),
        (digit, place) -> cast(if(place % 2 = 0, digit, translate(digit, '123456789', '246813579')) AS int)
    ),
    0,
    (total, digit) -> total + digit
)"""


@dataclass(frozen=True)
class IdentifierKind:
    """Detection rule for one kind of identifier.

    Texts that pass the cheap ``hint`` prefilter are searched for ``pattern``, and matches must satisfy
    ``valid``. ``identity`` normalizes a match; matches with equal values refer to the same entity.
    """

    name: str
    hint: str
    pattern: str
    identity: str
    valid: str = "true"


# Lookbehinds and possessive quantifiers give linear time and constant stack depth without changing the matches.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        hint="contains(text, '@')",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        identity="lower(match.value)",
    ),
    IdentifierKind(
        "ip",
        hint="has_digit",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        identity="match.value",
        valid="forall(split(match.value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    IdentifierKind(
        "card",
        hint="has_digit",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        identity=_DIGITS,
        valid=let(
            f"if(length(digits) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
            digits=_DIGITS,
        ),
    ),
    IdentifierKind(
        "phone",
        hint="has_digit AND contains(text, '+')",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        identity=_DIGITS,
        valid=f"length({_DIGITS}) BETWEEN 8 AND 15",
    ),
)


def _extract_mentions(kind: IdentifierKind) -> str:
    valid_matches = (
        f"filter({find_matches('text', kind.pattern)}, match -> {kind.valid})"
    )
    mention = (
        f"struct('{kind.name}' AS kind, match.start AS start, match.end AS end, "
        f"xxhash64('{kind.name}', {kind.identity}) AS entity)"
    )
    return f"if({kind.hint}, transform({valid_matches}, match -> {mention}), array())"


# SQL expression for the identifiers in ``text``, ordered by kind and start, with the identity hash as ``entity``.
MENTIONS = let(
    f"concat({', '.join(map(_extract_mentions, IDENTIFIER_KINDS))})",
    has_digit="text RLIKE '[0-9]'",
)
