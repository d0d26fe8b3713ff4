"""Audit how document filters interact across every possible filter order.

The transducer scans each text once, and each document is reduced to the set of filters it fails.
Documents with the same failure set behave identically in every order, so all permutations are
evaluated on the counts per set, at a cost independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame

from duesight.functions.values import flag, literal
from duesight.llm.frames import ID_ORDER, ColumnPassthrough, join_counts, require
from duesight.llm.runtime import make_text_udf
from duesight.llm.transducer import COUNT_COLUMNS, count_texts
from duesight.operators.relational import aggregate, with_columns, project
from duesight.scratch import Scratch

SYMBOLS = "#$%&*|"

# Failure condition per filter: too short, repetitive, too much uppercase, markup symbols, duplicate.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

# The audit emits one row per step of each permutation: 35,280 rows per part for seven filters.
MAX_FILTERS = 7


def judge_by_filters(
    documents: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    symbols: str = SYMBOLS,
) -> DataFrame:
    """Add text metrics, ``is_copy`` and ``failed``, the names of the ``filters`` each document fails.

    The metrics are ``n_words`` (split on ASCII whitespace), ``n_distinct_words`` (compared exactly),
    ``n_code_points``, ``n_capitals`` (A-Z) and ``n_symbols`` (the ASCII ``symbols``). ``is_copy`` is
    true if a smaller ``doc_id`` has the same text. Each filter is a SQL predicate over these columns
    that is true when a document fails; a null result counts as a pass.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text are not
    flagged as duplicates of each other.
    """
    require(symbols.isascii(), "symbols must be ASCII characters")
    spark = documents.sparkSession
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    scratch = Scratch(spark)
    keyed_df = with_columns(
        passthrough.rows,
        id_order=ID_ORDER,
        digest="unhex(sha2(coalesce(text, ''), 256))",
    )
    duplicates = aggregate(
        keyed_df, ["digest"], first_id="min(id_order)", weight="count(*)"
    )
    duplicates = scratch.save(duplicates.filter("weight > 1"), "copies")

    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    count_udf = make_text_udf(
        spark, partial(count_texts, symbols=symbols.encode()), f"struct<{fields}>"
    )
    counts_df = keyed_df.withColumn("counts", count_udf("text"))
    joined_df = join_counts(
        counts_df, duplicates, "digest", salt="id_order", how="left"
    )
    metrics_df = project(
        joined_df, "*", "counts.*", is_copy="coalesce(first_id < id_order, false)"
    )
    failure_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in filters.items()
    )
    metric_columns = {name: name for name in (*COUNT_COLUMNS, "is_copy")}
    return passthrough.finish(
        metrics_df, **metric_columns, failed=f"array_compact(array({failure_exprs}))"
    )


def audit_filter_orders(
    filter_results: DataFrame,
    filters: Sequence[str] = tuple(STANDARD_FILTERS),
    part: str = "''",
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate the ``failed`` column into one row per ``part``, permutation of ``filters`` and step.

    ``filter_order`` is the concatenated filter names, and ``step`` is 1-based. The document counts are
    ``kept`` (remaining after the step), ``removed`` (dropped by it), ``redundant`` (failing its filter
    but already removed) and ``unique_fails`` (failing only its filter). Each entry in ``losses`` adds a
    count of the removed documents that meet its condition. ``shapley`` sums the filter's removals over
    all permutations; divide it by the number of permutations to get the filter's Shapley value.

    ``part`` is a grouping expression, with null treated as ''. Duplicate rows are all counted. A null
    ``failed`` means no failures. Empty input has no groups, so it produces no rows.
    """
    losses = losses or {}
    require(
        0 < len(filters) <= MAX_FILTERS, f"there must be 1 to {MAX_FILTERS} filters"
    )
    filter_bits = {name: 1 << index for index, name in enumerate(filters)}
    orders = ["".join(order) for order in permutations(filters)]
    require(
        len(set(orders)) == len(orders), "the filters' names must tell all orders apart"
    )

    bit_exprs = (
        f"{bit} * {flag(f'array_contains(failed, {literal(name)})')}"
        for name, bit in filter_bits.items()
    )
    failure_masks = project(
        filter_results,
        part=f"coalesce(CAST({part} AS STRING), '')",
        fails=" + ".join(bit_exprs),
        **{name: flag(condition) for name, condition in losses.items()},
    )
    loss_aggs = {name: f"sum({name})" for name in losses}
    mask_counts = aggregate(
        failure_masks, ["part", "fails"], documents="count(*)", **loss_aggs
    )

    def sum_if(column: str, condition: str) -> str:
        return f"sum(if({condition}, {column}, 0))"

    removed_at_step = "fails & (earlier | own) = own"
    step_counts = aggregate(
        mask_counts.selectExpr("*", f"inline({_permutation_steps(filter_bits)})"),
        ["part", "filter_order", "step", "own"],
        kept=sum_if("documents", "fails & (earlier | own) = 0"),
        removed=sum_if("documents", removed_at_step),
        redundant=sum_if("documents", "fails & own <> 0 AND fails & earlier <> 0"),
        unique_fails=sum_if("documents", "fails = own"),
        **{name: sum_if(name, removed_at_step) for name in losses},
    )
    return with_columns(
        step_counts, shapley="sum(removed) OVER (PARTITION BY part, own)"
    ).drop("own")


def _permutation_steps(bits: Mapping[str, int]) -> str:
    """Build a SQL array of all permutation steps, with bitmasks for the ``own`` and ``earlier`` filters."""
    steps = (
        f"({literal(''.join(order))}, {index + 1}, {bits[name]}, {sum(map(bits.get, order[:index]))})"
        for order in permutations(bits)
        for index, name in enumerate(order)
    )
    fields = "filter_order: string, step: int, own: int, earlier: int"
    return f"CAST(array({', '.join(steps)}) AS array<struct<{fields}>>)"
