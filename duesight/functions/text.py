"""Free-text normalisation. Inputs are evaluated repeatedly, so pass a column or a cheap expression."""

from __future__ import annotations

from duesight.functions.values import literal

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def _has_visible_ascii_ends(text: str) -> str:
    """Check whether the text starts and ends with visible ASCII, at a tenth of the cost of a trim."""
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    return f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7f'"


def _strip(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"if({_has_visible_ascii_ends(text)}, {text}, {_strip(text)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return (
        f"if({text} >= '!' AND {text} < '~', false, coalesce({_strip(text)}, '') = '')"
    )


def folded(text: str) -> str:
    """Normalise text for comparison: trim, convert to uppercase and replace null with ''."""
    return f"upper(coalesce({trimmed(text)}, ''))"


def cleaned(text: str) -> str:
    """Trim the text, then strip trailing colons. Whitespace before the colons is preserved."""
    is_clean = f"{_has_visible_ascii_ends(text)} AND NOT endswith({text}, ':')"
    return f"if({is_clean}, {text}, trim(TRAILING ':' FROM {_strip(text)}))"


def extract_carrier_code(normalized_text: str) -> str:
    """Extract the code from a carrier message, e.g. '24-NO SIGNAL:' becomes 'NOSIGNAL'."""
    return f"regexp_replace(trim(LEADING '0123456789' FROM {normalized_text}), '[^A-Z0-9]+', '')"


def normalize_busy_case(text: str) -> str:
    """Replace every case-insensitive match of 'busy' with 'Busy'."""
    return f"regexp_replace({text}, '(?iu)busy', 'Busy')"


def wrap_in_single_quotes(text: str) -> str:
    """Wrap the text in single quotes so spreadsheets keep leading zeros. Nulls are preserved."""
    quote = literal("'")
    return f"concat({quote}, {text}, {quote})"
