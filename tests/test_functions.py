from __future__ import annotations

from datetime import date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight.errors import InvalidRequestError
from duesight.functions import text
from duesight.functions.dates import hour_of, month_of, time_slice
from duesight.functions.values import literal, one_of
from duesight.operators.timeline import day_column, day_heading
from duesight.request import Period

EDGE_CASE_CHARACTERS = (
    text.WHITE_SPACE + "aZ09:_-~!'\"\\${}é😀\x00\x1c\x7f\N{ZERO WIDTH SPACE}"
)
EDGE_CASE_TEXT_STRATEGY = st.text(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=6)


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0x3100)))
    assert text.WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", characters))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=100, max_size=200))
def test_text_functions_match_python_equivalents(spark, texts):
    text_functions = (text.trimmed, text.is_blank, text.folded, text.cleaned)
    df = spark.createDataFrame([(value,) for value in texts], "t STRING")
    for value, *actual in df.selectExpr(
        "t", *(func("t") for func in text_functions)
    ).collect():
        stripped = value.strip(text.WHITE_SPACE)
        assert actual == [
            stripped,
            stripped == "",
            stripped.upper(),
            stripped.rstrip(":"),
        ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=20, max_size=40))
def test_text_round_trips_as_sql_literal(spark, texts):
    texts = [*texts, "${spark.app.name}", "' OR '1' = '1"]
    assert (
        spark.range(1).selectExpr(f"array({', '.join(map(literal, texts))})").first()[0]
        == texts
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.folded("CAST(NULL AS STRING)"), ""),
        (text.is_blank("CAST(NULL AS STRING)"), True),
        (text.cleaned("' paid ::'"), "paid "),
        (text.extract_carrier_code(text.folded("' 24-No Signal:'")), "NOSIGNAL"),
        (text.extract_carrier_code("'SIP-486'"), "SIP486"),
        (text.extract_carrier_code("'12 34X'"), "34X"),
        (text.normalize_busy_case("'BUSY, so busy'"), "Busy, so Busy"),
        (text.wrap_in_single_quotes("'007'"), "'007'"),
        (text.wrap_in_single_quotes("CAST(NULL AS STRING)"), None),
        (one_of("1", []), False),
        (month_of(literal(datetime(2026, 6, 30, 23, 59))), date(2026, 6, 1)),
        # This hour does not exist in the session's time zone.
        (hour_of(literal(datetime(2026, 3, 29, 2, 30))), datetime(2026, 3, 29, 2)),
        (time_slice(literal(datetime(1, 1, 1, 1, 0)), 30), 2),
    ],
)
def test_expression(spark, expression, expected):
    assert spark.range(1).selectExpr(expression).first()[0] == expected


def test_day_heading_and_column_name_formats():
    assert day_heading(date(2026, 6, 1)) == "01-Jun-26"
    assert day_column(date(2026, 12, 31)) == "day_31_dec_26"


def test_prior_period_spans_previous_month_to_day_before_start():
    assert Period.of("2026-06-15", "2026-06-17").prior == Period.of(
        "2026-05-01", "2026-06-14"
    )
    assert Period.month_of("2026-01-20").prior == Period.month_of("2025-12-01")
    assert Period.month_of(datetime(2028, 2, 3, 4)).end == date(2028, 2, 29)


@pytest.mark.parametrize(
    "dates", [("2026-06-02", "2026-06-01"), ("June", "2026-06-01"), (None, None)]
)
def test_invalid_periods_are_rejected(dates):
    with pytest.raises(InvalidRequestError):
        Period.of(*dates)
