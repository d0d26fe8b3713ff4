"""SQL expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from duesight.functions.values import literal

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z"
_PATH_STRIP_PATTERN = r"/(?=/)|/(index\.html?)?\z"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {literal(_URL_PARTS_PATTERN)}, {group_index})"


def url_host(url: str) -> str:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z; '' if absent."""
    return f"translate({_extract_url_part(url, 1)}, '{ascii_uppercase}', '{ascii_lowercase}')"


def url_path(url: str) -> str:
    """Extract the path (after the host, up to ``?`` or ``#``); '' if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: str) -> str:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, duplicate and trailing slashes, index file,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = f"regexp_replace({url_host(url)}, {literal(_HOST_STRIP_PATTERN)}, '')"
    path = f"regexp_replace({url_path(url)}, {literal(_PATH_STRIP_PATTERN)}, '')"
    param_filter = f"parameter -> parameter <> '' AND parameter NOT RLIKE {literal(TRACKING_PARAMETER)}"
    query = f"array_join(sort_array(filter(split({_extract_url_part(url, 3)}, '&'), {param_filter})), '&')"
    return f"concat(nullif({host}, ''), {path}, '?', {query})"
