"""Tests for the generic operators, compared with brute-force results on small random datasets."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from duesight.errors import DataCheckError, InvalidRequestError
from duesight.functions.ordering import desc_int_key
from duesight.operators import paging
from duesight.operators.components import connected_components
from duesight.operators.relational import enrich, first_per_key, lookup_join
from duesight.operators.sequences import (
    SkewAwareWindow,
    find_hot_keys,
    first_after,
    last_at_or_before,
)
from duesight.queries.quality import duplicate_keys
from tests.comparison import assert_same_rows
from tests.rows import make_blast_call, make_voice_call, sources, values

NOON = datetime(2026, 6, 1, 12)


def test_first_per_key_respects_null_ordering(spark):
    rows = [
        (1, None, "n"),
        (1, -(2**63), "low"),
        (1, 5, None),
        (1, 5, "b"),
        (1, 5, "a"),
        (2, None, None),
    ]
    df = spark.createDataFrame(rows, "k INT, n BIGINT, v STRING")
    for nulls_first, expected in [(False, "a"), (True, "n")]:
        result_df = first_per_key(
            df, ["k"], [desc_int_key("n", nulls_first=nulls_first)], ["v"]
        )
        assert values(result_df, "k", "v") == [(1, expected), (2, None)]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None), (1, "one"), (1, "one"), (2, None)]),
        ("inner", [(1, "one"), (1, "one")]),
        ("left_semi", [(1,), (1,)]),
        ("left_anti", [(None,), (2,)]),
    ],
)
def test_lookup_join_does_not_match_null_keys(spark, how, expected):
    facts_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k INT")
    lookup_df = spark.createDataFrame([(1, "one"), (None, "none")], "k INT, v STRING")
    assert_same_rows(lookup_join(facts_df, lookup_df, ["k"], how).collect(), expected)


def test_enrich_fails_on_duplicate_key_even_if_columns_are_unused(spark):
    feature_df = spark.createDataFrame([(1, "a"), (1, "b")], "id BIGINT, v STRING")
    assert enrich(spark.range(3), "id", [feature_df.limit(1)]).count() == 3
    with pytest.raises(PySparkException, match="id 1 has 2 rows"):
        enrich(spark.range(3), "id", [feature_df]).count()


def test_strict_key_check_reports_table_name(spark):
    unique_sources = sources(
        spark, voicebot_history=[make_voice_call(1, 1), make_voice_call(1, 2)]
    )
    assert duplicate_keys(spark, unique_sources, strict=True).collect() == []
    with pytest.raises(DataCheckError, match="blaster_history repeats 1 value"):
        duplicate_keys(
            spark,
            sources(
                spark, blaster_history=[make_blast_call(1, 4), make_blast_call(2, 4)]
            ),
            strict=True,
        )


def generate_random_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [None, *(NOON + timedelta(seconds=100 * step) for step in range(30))]
    return [
        (rng.choice([None, 1, 1, rng.randrange(30)]), rng.choice(times), n % 5)
        for n in range(count)
    ]


def test_find_hot_keys_detects_keys_above_threshold(spark, monkeypatch):
    df = spark.createDataFrame([(1,)] * 5 + [(2,)] * 2, "k INT")
    assert find_hot_keys(df, ["k"]) is None
    monkeypatch.setattr("duesight.operators.sequences.HOT_KEY_ROWS", 2)
    assert values(df.filter(find_hot_keys(df, ["k"])), "k") == [1] * 5


def test_find_hot_keys_keeps_most_frequent_keys_when_capped(spark, monkeypatch):
    monkeypatch.setattr("duesight.operators.sequences.HOT_KEY_ROWS", 1)
    monkeypatch.setattr("duesight.operators.sequences.MAX_NAMED_HOT_KEYS", 2)
    df = spark.range(1, 6).selectExpr("id AS k", "explode(sequence(1, id))")
    assert values(df.filter(find_hot_keys(df, ["k"])), "k") == [4] * 4 + [5] * 5


def test_running_aggregates(spark, hot_keys):
    rows = list({row for row in generate_random_events(1, 150) if None not in row})
    df = spark.createDataFrame(rows, "k INT, t TIMESTAMP_NTZ, n INT")
    window = SkewAwareWindow(["k"], "t", find_hot_keys(df, ["k"]), ties=["n"])
    result_df = window.after(
        window.before(df, so_far=("sum", "n"), last=("max", "t")), next=("min", "t")
    )

    def build_expected_row(row: tuple) -> tuple:
        before = [other for other in rows if other[0] == row[0] and other < row]
        after = [other for other in rows if other[0] == row[0] and other > row]
        prev_time = max(before)[1] if before else None
        next_time = min(after)[1] if after else None
        return (*row, sum(n for *_, n in before), prev_time, next_time)

    assert_same_rows(result_df.collect(), map(build_expected_row, rows))


@pytest.mark.parametrize("join", [last_at_or_before, first_after])
def test_as_of_joins(spark, hot_keys, join):
    probes = generate_random_events(2, 100)
    events = generate_random_events(3, 80)

    def find_nearest_event(key: int | None, time: datetime | None) -> tuple | None:
        candidates = [
            (ts, n) for k, ts, n in events if None not in (key, time, ts) and k == key
        ]
        if join is first_after:
            return min((event for event in candidates if event[0] > time), default=None)
        return max((event for event in candidates if event[0] <= time), default=None)

    result_df = join(
        spark.createDataFrame(probes, "k INT, t TIMESTAMP_NTZ, n INT"),
        "t",
        spark.createDataFrame(events, "k INT, at TIMESTAMP_NTZ, m INT"),
        "at",
        key="k",
    )
    assert_same_rows(
        result_df.collect(), [(*row, find_nearest_event(*row[:2])) for row in probes]
    )


GRAPHS = {
    "sorted chain": [(n, n + 1) for n in range(300)],
    "hub": [(999, n) for n in range(200)] + [(5, 5), (1000, 1000)],
    "sparse": [tuple(random.Random(n).sample(range(400), 2)) for n in range(220)] * 2,
    "no edges": [],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components(spark, monkeypatch, graph):
    # Use small tasks so that most merging happens across tasks, over multiple iterations.
    monkeypatch.setattr("duesight.operators.components.EDGES_PER_TASK", 16)
    expected: dict[int, frozenset] = {}
    for a, b in GRAPHS[graph]:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        spark.createDataFrame(GRAPHS[graph], "a INT, b INT")
    )
    # If the plan's size estimate compounded across iterations, it would be thousands of bits long.
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 200
    )

    actual = components_df.collect()
    members = {
        label: frozenset(n for n, node_label in actual if node_label == label)
        for _, label in actual
    }
    assert len(actual) == len(expected)
    assert set(members.values()) == set(expected.values())


def test_pages_are_numbered_across_partitions(spark):
    keys = [f"K{n}" for n in range(1003)] + ["😀", "～", ""]
    df = spark.createDataFrame([(key,) for key in keys], "k STRING")
    pages_df = paging.add_page_numbers(df, "k")
    expected = [
        (n + 1, key, n // 100 + 1, n % 100 + 1, 11)
        for n, key in enumerate(sorted(keys))
    ]
    assert (
        values(pages_df, "row_no", "k", "page_no", "page_row", "page_count") == expected
    )


@pytest.fixture(params=["leading keys", "numbered keys"])
def page_search(request, monkeypatch) -> None:
    """Run a test once for each page lookup strategy."""
    if request.param == "numbered keys":
        monkeypatch.setattr(paging, "MAX_LEADING_KEYS", 0)


def test_get_page_returns_requested_page(spark, settings, page_search):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(250)
    assert [row.id for row in paging.get_page(df, "id").collect()] == list(range(100))
    assert [row.id for row in paging.get_page(df, "id", 3).collect()] == list(
        range(200, 250)
    )
    assert paging.get_page(df, "id", 4).collect() == []
    for page, size in [(0, 100), (1, 0)]:
        with pytest.raises(InvalidRequestError):
            paging.get_page(df, "id", page, size)


def test_get_page_sorts_null_keys_first(spark, page_search):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "`Account No.` STRING")
    for page, size, expected in [(1, 1, [None]), (1, 2, [None, "a"]), (2, 2, ["b"])]:
        assert [
            key for (key,) in paging.get_page(df, "Account No.", page, size).collect()
        ] == expected
    assert paging.get_page(df.limit(0), "Account No.").collect() == []


def test_deep_pagination_avoids_offset(spark, monkeypatch):
    df = spark.range(300_000, numPartitions=8).selectExpr("id * 7 % 300000 AS k")
    monkeypatch.setattr(
        type(df), "offset", lambda *_: pytest.fail("an offset is skipped in one place")
    )
    assert [row.k for row in paging.get_page(df, "k", 2_500).collect()] == list(
        range(249_900, 250_000)
    )
    assert paging.get_page(df, "k", 2**31).collect() == []
