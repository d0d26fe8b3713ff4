"""SQL expressions that find and replace text spans, with offsets in code points.

Spark has no function that returns the offsets of all matches, and its ``substring`` scans a string from
the start. These expressions avoid an O(text length * matches) cost, so they scale to any number of matches.
"""

from __future__ import annotations

from duesight.functions.values import literal


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions in ``body``. Each is evaluated once and is visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, combine: str) -> str:
    """Build an inclusive scan of a non-empty array, using the SQL lambda ``combine`` and starting from 0.

    Blocks of sqrt(n) elements are pre-aggregated, since appending to an array would copy it.
    """

    def fold(array: str, initial: str = "0") -> str:
        return f"aggregate({array}, {initial}, {combine})"

    prior_blocks_agg = fold("slice(blocks, 1, cast(place div width AS int))")
    block_prefix = "slice(numbers, place - place % width + 1, place % width + 1)"
    return let(
        f"transform(numbers, (number, place) -> {fold(block_prefix, prior_blocks_agg)})",
        numbers=numbers,
        width="cast(sqrt(size(numbers)) AS int)",
        blocks=f"transform(sequence(1, size(numbers), width), low -> {fold('slice(numbers, low, width)')})",
    )


def find_matches(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches of ``pattern`` as (``start``, ``end``, ``value``)."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(found))"
    offset_deltas = (
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))"
    )
    ends = prefix_scan(offset_deltas, "(total, step) -> total + step")
    to_span = "(value, stop) -> struct(stop - length(value) AS start, stop AS end, value AS value)"
    return let(
        f"if(size(found) > 0, zip_with(found, {ends}, {to_span}), array())",
        found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def to_fixed_width(text: str) -> str:
    """Build SQL that encodes ``text`` with four bytes per code point, for ``fixed_width_substring``."""
    return f"encode({text}, 'UTF-32')"


def fixed_width_substring(encoded: str, start: str, end: str) -> str:
    """Build SQL that extracts code points [``start``, ``end``) from text encoded by ``to_fixed_width``."""
    byte_slice = f"substring({encoded}, 4 * ({start}) + 1, 4 * ({end} - ({start})))"
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def replace_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each of ``spans`` (``start``, ``end``, ``replacement``) in ``text``.

    Overlapping spans are merged and take the replacement of the earliest span, or the longest on a tie.
    """
    prev_end = "if(place = 0, 0, reach[place - 1])"
    segment = f"concat({fixed_width_substring('wide', prev_end, 'span.start')}, span.replacement)"
    segments = f"transform(ordered, (span, place) -> if(span.start < {prev_end}, '', {segment}))"
    tail = f"substring({text}, element_at(reach, -1) + 1)"
    sort_key = "span -> struct(span.start AS start, -span.end AS short, span.replacement AS replacement)"
    replaced = let(
        f"concat(array_join({segments}, ''), {tail})",
        wide=to_fixed_width(text),
        ordered=f"sort_array(transform({spans}, {sort_key}))",
        reach=prefix_scan(
            "transform(ordered, span -> -span.short)",
            "(far, stop) -> greatest(far, stop)",
        ),
    )
    return f"if(size({spans}) > 0, {replaced}, {text})"
