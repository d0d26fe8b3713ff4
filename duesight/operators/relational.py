"""Shared relational operators that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.ordering import first_by
from duesight.functions.values import quote_identifier, literal


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return rows.selectExpr(*columns, *_alias_expressions(expressions))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace the named columns. Every expression is resolved against the input columns."""
    if {*map(str.lower, rows.columns)}.isdisjoint(map(str.lower, expressions)):
        # selectExpr makes far fewer JVM calls than withColumns.
        return project(rows, "*", **expressions)
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_split_codegen(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``with_columns``, but evaluate long expressions in a separate generated method.

    Whole-stage codegen fuses consecutive projections into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A generator, here a single-row explode, starts a new method.
    """
    return with_columns(rows, _once="explode(array(0))", **expressions).drop("_once")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` (columns or ``expression AS name``) and compute the named aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(aggregates))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_by``, breaking ties by the lowest ``columns``."""
    first_rows = aggregate(rows, keys, picked=first_by(order_by, columns))
    return project(
        first_rows, *keys, **{column: f"picked.{column}" for column in columns}
    )


def top_ranked_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the top-ranked rows per ``key`` by ``order_by``, including ties.

    Expensive tie-breaker columns can then be computed for just these rows. Each task emits only its
    local top-ranked rows, so hot keys are reduced before the shuffle.
    """
    rank_expr = f"rank() OVER (PARTITION BY {key} ORDER BY {', '.join(order_by)})"
    return with_columns(rows, _place=rank_expr).filter("_place = 1").drop("_place")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed or null, to a ``lookup`` table with one row per key.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A null-safe join is
    partitioned differently from a group-by on the same keys, so both conditions always hold, even
    when ``lookup`` is an aggregate or the result is grouped again.

    Null keys never match. If the join keeps those rows, they are salted by input partition to avoid skew.
    """
    keys_not_null = all_not_null(*keys)
    lookup = lookup.filter(keys_not_null)
    if how in ("inner", "left_semi"):
        return _null_safe_join(
            facts.filter(keys_not_null), lookup, {key: key for key in keys}, how
        )
    facts = project(facts, "*", _lane=f"if({keys_not_null}, -1, spark_partition_id())")
    salted_keys = {**{key: key for key in keys}, "_lane": f"if({keys_not_null}, -1, 0)"}
    return _null_safe_join(facts, lookup, salted_keys, how)


def null_safe_filter_join(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``other``."""
    return _null_safe_join(rows, other, {key: key for key in other.columns}, how)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], how: str
) -> DataFrame:
    """Join columns of ``left`` to expressions over ``right`` using ``<=>``, dropping the right-side keys."""
    value_columns = (
        quote_identifier(column) for column in right.columns if column not in keys
    )
    aliased_right = project(
        right, *value_columns, **{f"_{key}": sql for key, sql in keys.items()}
    )
    join_condition = " AND ".join(f"{key} <=> _{key}" for key in keys)
    return left.join(aliased_right, F.expr(join_condition), how).drop(
        "_lane", *(f"_{key}" for key in keys)
    )


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate checking that all ``columns`` are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _assert_no_fan_out(rows: DataFrame, key: str, count_expr: str) -> DataFrame:
    """Return ``rows`` unchanged, failing the job if ``count_expr``, the row count per key, exceeds 1.

    The check runs as part of the query, so it needs no extra pass over the data.
    """
    error_prefix = literal(
        f"enrichment changed the row count, as an input repeats a key: {key}"
    )
    message = f"concat_ws(' ', {error_prefix}, {key}, 'has', {count_expr}, 'rows')"
    return rows.filter(f"if({count_expr} <= 1, true, raise_error({message}))")


def enrich(base: DataFrame, key: str, features: Iterable[DataFrame]) -> DataFrame:
    """Left-join tables with one row per ``key`` to ``base``, and fail if the row count changes.

    Left joins never drop rows, so it is enough to check the result for duplicate keys.
    """
    joined = base
    for feature in features:
        # Aggregated features are already partitioned by the key, so a sort-merge join adds no shuffle.
        joined = joined.join(feature.hint("merge"), key, "left")
    counted = with_columns(joined, _copies=f"count(*) OVER (PARTITION BY {key})")
    return _assert_no_fan_out(counted, key, "_copies").drop("_copies")


@dataclass(frozen=True)
class Measure:
    """A set of aggregate columns computed per group.

    ``aggregates`` are computed over the rows matching the ``rows`` predicate. ``outputs`` are
    expressions over those aggregates, and default to the aggregates themselves.
    """

    aggregates: Mapping[str, str]
    outputs: Mapping[str, str] | None = None
    rows: str = "true"

    @property
    def columns(self) -> Mapping[str, str]:
        return self.outputs or {name: name for name in self.aggregates}

    def only(self, rows: str) -> Measure:
        """Return a copy of this measure further filtered by the ``rows`` predicate."""
        return replace(self, rows=f"({self.rows}) AND ({rows})")


def summarise(
    rows: DataFrame, *measures: Measure, keys: Sequence[str] = ("loanmstid",)
) -> DataFrame:
    """Compute ``measures`` in one aggregation, returning one row per key that matches any measure's filter."""
    conditions = dict.fromkeys(f"({measure.rows})" for measure in measures)
    filtered = rows if "(true)" in conditions else rows.filter(" OR ".join(conditions))
    aggregates = {
        name: f"{sql} FILTER (WHERE {measure.rows})"
        for measure in measures
        for name, sql in measure.aggregates.items()
    }
    outputs = {
        name: sql for measure in measures for name, sql in measure.columns.items()
    }
    return project(aggregate(filtered, keys, **aggregates), *keys, **outputs)


def enrich_with_measures(
    base: DataFrame,
    key: str,
    rows: DataFrame,
    *measures: Measure,
    features: Sequence[DataFrame] = (),
) -> DataFrame:
    """Like ``enrich``, but also add ``measures`` aggregated from ``rows`` by ``key``.

    All tables are unioned with ``rows`` and aggregated together, so there is one shuffle and no join. This
    suits tables read from storage, which have no partitioning for a join to reuse.
    """
    tables = {f"_table_{index}": table for index, table in enumerate([base, *features])}
    packed_tables = (
        project(table, key, _packed="true", **{name: f"struct(* EXCEPT ({key}))"})
        for name, table in tables.items()
    )
    base_count, *feature_counts = counts = {
        f"{name}_rows": f"count({name})" for name in tables
    }
    passthrough = Measure(
        {**{name: f"any_value({name}, true)" for name in tables}, **counts}
    )
    row_measures = (measure.only("_packed IS NULL") for measure in measures)
    summary = summarise(
        union_by_name([*packed_tables, rows]), passthrough, *row_measures, keys=[key]
    )
    count_expr = " * ".join(
        [base_count, *(f"greatest({count}, 1)" for count in feature_counts)]
    )
    return _assert_no_fan_out(
        summary.filter(f"{base_count} > 0"), key, count_expr
    ).selectExpr(
        key,
        *(f"{name}.*" for name in tables),
        *(name for measure in measures for name in measure.columns),
    )
