"""Priority-ordered keyword rules for free text, applied as native expressions or, for large tables, a join."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from duesight.functions.text import extract_carrier_code, cleaned, folded
from duesight.functions.values import literal
from duesight.operators.relational import (
    aggregate,
    with_columns,
    with_columns_split_codegen,
    lookup_join,
    project,
)

# Maximum number of rules to inline in the query plan. Larger rule tables are joined instead.
MAX_COMPILED_RULES = 1_000

# Blocking key length: a 'contains' rule is only tested on text that contains its keyword's prefix.
_PREFIX_LENGTH = 4

# Maps each equality match kind to the SQL expression that is compared with the keyword.
_MATCH_EXPRS_BY_KIND = {
    "equals": "match_folded",
    "code": extract_carrier_code("match_folded"),
    "exact": "match_text",
}
_EQUALITY_TESTS = " ".join(
    f"WHEN '{kind}' THEN {match_expr} = rule.keyword"
    for kind, match_expr in _MATCH_EXPRS_BY_KIND.items()
)
# Equivalent of ``Rule.condition`` for a rule stored in the ``rule`` struct column.
_RULE_MATCHES = f"""
    CASE rule.match_kind WHEN 'contains' THEN contains(match_folded, rule.keyword) {_EQUALITY_TESTS} END
    AND (rule.also_keyword IS NULL OR contains(match_folded, rule.also_keyword))
    AND (rule.shorter_than IS NULL OR match_duration < rule.shorter_than)"""


class Rule(NamedTuple):
    """One row of the rule table. Within a rule set, the lowest ``rule_no`` has the highest priority."""

    rule_no: int
    rule_set: str
    match_kind: str
    keyword: str
    also_keyword: str | None
    shorter_than: float | None
    disposition: str

    @property
    def condition(self) -> str:
        """The rule's SQL predicate over the columns added by ``prepare_text``."""
        if self.match_kind == "contains":
            predicates = [f"contains(match_folded, {literal(self.keyword)})"]
        elif self.match_kind in _MATCH_EXPRS_BY_KIND:
            predicates = [
                f"{_MATCH_EXPRS_BY_KIND[self.match_kind]} = {literal(self.keyword)}"
            ]
        else:
            return "false"
        if self.also_keyword is not None:
            predicates.append(f"contains(match_folded, {literal(self.also_keyword)})")
        if self.shorter_than is not None:
            predicates.append(f"match_duration < {literal(self.shorter_than)}")
        return " AND ".join(predicates)

    @property
    def compared_form(self) -> str | None:
        """The expression compared with the keyword, or None if the rule is not a simple equality check."""
        is_keyword_only = self.also_keyword is None and self.shorter_than is None
        return _MATCH_EXPRS_BY_KIND.get(self.match_kind) if is_keyword_only else None


class Outcome(NamedTuple):
    """A rule's disposition: the raw ``label``, the cleaned ``result`` and its case-folded lookup ``key``."""

    label: str
    result: str
    key: str


def prepare_text(
    df: DataFrame, text_expr: str, duration_expr: str = "NULL"
) -> DataFrame:
    """Add the ``match_*`` columns that rules are evaluated on, so each is computed once per row."""
    return with_columns(
        df,
        match_text=text_expr,
        match_folded=folded(text_expr),
        match_duration=f"CAST({duration_expr} AS DOUBLE)",
    )


class Rules(ABC):
    """Base class for applying rule sets to the output of ``prepare_text``."""

    @staticmethod
    def load(table: DataFrame) -> Rules:
        """Load a rule table, choosing compiled or join-based matching by its size."""
        normalized_df = project(
            table, *Rule._fields, result=cleaned("disposition"), key=folded("result")
        )
        rows = normalized_df.limit(MAX_COMPILED_RULES + 1).collect()
        if len(rows) > MAX_COMPILED_RULES:
            return JoinedRules(table)
        return CompiledRules(
            {
                Rule(*row[:-2]): Outcome(row.disposition, row.result, row.key)
                for row in rows
            }
        )

    @abstractmethod
    def with_winner(
        self,
        df: DataFrame,
        output_col: str,
        rule_set: str,
        unconnected: str | None = None,
    ) -> DataFrame:
        """Add the disposition of the highest-priority matching rule, or null if no rule matches.

        If ``unconnected`` is given, rows that are not ``connected`` use that rule set instead.
        """


class CompiledRules(Rules):
    """Rules compiled to SQL expressions, which run in the scan stage without a shuffle."""

    def __init__(self, outcomes: Mapping[Rule, Outcome]) -> None:
        self._outcomes = outcomes
        self._rules = sorted(outcomes, key=lambda rule: rule.rule_no)

    def with_winner(
        self,
        df: DataFrame,
        output_col: str,
        rule_set: str,
        unconnected: str | None = None,
    ) -> DataFrame:
        disposition_expr = self._winner(
            lambda rule: literal(rule.disposition), rule_set, unconnected
        )
        return with_columns_split_codegen(
            df, **{output_col: f"CAST({disposition_expr} AS STRING)"}
        )

    def numbered_outcomes(
        self, rule_set: str, unconnected: str | None = None
    ) -> tuple[list[Outcome], str]:
        """Return the rule sets' distinct outcomes and an expression for the matched outcome's index."""
        rules = (
            rule for rule in self._rules if rule.rule_set in (rule_set, unconnected)
        )
        outcomes = sorted({self._outcomes[rule] for rule in rules})
        index_expr = self._winner(
            lambda rule: str(outcomes.index(self._outcomes[rule])),
            rule_set,
            unconnected,
        )
        return outcomes, f"CAST({index_expr} AS INT)"

    def _winner(
        self, value_fn: Callable[[Rule], str], rule_set: str, unconnected: str | None
    ) -> str:
        """Build an expression for ``value_fn`` of the first matching rule, or null if no rule matches."""

        def compile_rule_set(name: str) -> str:
            rules = (rule for rule in self._rules if rule.rule_set == name)
            groups = groupby(rules, key=lambda rule: rule.compared_form)
            exprs = [
                _first_match_expr(match_expr, list(group), value_fn)
                for match_expr, group in groups
            ]
            return f"coalesce({', '.join(exprs)})" if exprs else "NULL"

        return _branch_on_connected(
            compile_rule_set(rule_set), compile_rule_set(unconnected or rule_set)
        )


class JoinedRules(Rules):
    """Rules kept in a DataFrame and applied by joining each distinct text to its candidate rules."""

    def __init__(self, table: DataFrame) -> None:
        self._rules = project(
            table, match_set="rule_set", rule=f"struct({', '.join(Rule._fields)})"
        )

    def with_winner(
        self,
        df: DataFrame,
        output_col: str,
        rule_set: str,
        unconnected: str | None = None,
    ) -> DataFrame:
        rule_set_expr = _branch_on_connected(
            literal(rule_set), literal(unconnected or rule_set)
        )
        matched_df = self.with_matches(df, rule_set_expr)
        return with_columns(
            matched_df, **{output_col: "get(matches, 0).disposition"}
        ).drop("matches")

    def with_matches(self, df: DataFrame, rule_set_expr: str) -> DataFrame:
        """Add ``matches``: the matching rules from the set named by ``rule_set_expr``, in priority order."""
        df = with_columns(df, match_set=rule_set_expr)
        if df.isStreaming:
            # A stream cannot be joined with its own distinct texts, so join on the rule set alone.
            join_keys = ["match_set"]
            candidates_df = self._rules
        else:
            join_keys = ["match_set", "match_folded"]
            candidates_df = self._candidates(df)
        lookup_df = aggregate(
            candidates_df, join_keys, matches="sort_array(collect_list(rule))"
        )
        matches_expr = f"coalesce(filter(matches, rule -> {_RULE_MATCHES}), array())"
        return with_columns(
            lookup_join(df, lookup_df, join_keys), matches=matches_expr
        ).drop("match_set")

    def _candidates(self, df: DataFrame) -> DataFrame:
        """Pair each case-folded text with the rules that share a blocking key. No true match is missed."""
        ngram_exprs = ", ".join(
            f"regexp_extract_all(match_folded, {literal(f'(?s)(?=(.{{{length}}}))')}, 1)"
            for length in range(1, _PREFIX_LENGTH + 1)
        )
        text_blocking_keys = f"concat(array('', match_folded, {_MATCH_EXPRS_BY_KIND['code']}), {ngram_exprs})"
        texts_df = df.select("match_set", "match_folded").distinct()
        rule_blocking_key = f"""CASE rule.match_kind WHEN 'contains' THEN left(rule.keyword, {_PREFIX_LENGTH})
                                             WHEN 'exact' THEN {folded('rule.keyword')}
                                             ELSE rule.keyword END"""
        pairs_df = with_columns(
            texts_df, clue=f"explode(array_distinct({text_blocking_keys}))"
        ).join(with_columns(self._rules, clue=rule_blocking_key), ["match_set", "clue"])
        return pairs_df.filter(
            "rule.match_kind <> 'contains' OR contains(match_folded, rule.keyword)"
        )


def _branch_on_connected(connected: str, unconnected: str) -> str:
    return (
        connected
        if connected == unconnected
        else f"if(connected, {connected}, {unconnected})"
    )


def _first_match_expr(
    match_expr: str | None, rules: list[Rule], value_fn: Callable[[Rule], str]
) -> str:
    """Compile consecutive equality rules on ``match_expr`` to one map lookup, and other rules to a CASE."""
    if match_expr is None or len(rules) == 1:
        return f"CASE {' '.join(f'WHEN {rule.condition} THEN {value_fn(rule)}' for rule in rules)} END"
    values = {rule.keyword: value_fn(rule) for rule in reversed(rules)}
    entries = ", ".join(
        f"{literal(keyword)}, {value}" for keyword, value in values.items()
    )
    return f"try_element_at(map({entries}), {match_expr})"
