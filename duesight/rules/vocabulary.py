"""The classification rules and label lookups used by a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duesight.functions.text import cleaned, folded
from duesight.functions.values import constant
from duesight.operators.relational import with_columns, with_columns_split_codegen
from duesight.rules.labels import ENTRY_TYPE, Labels
from duesight.rules.matching import CompiledRules, Rules
from duesight.session import shared_property
from duesight.sources.schemas import ALIASES, RANKING, RULES
from duesight.sources.tables import Sources


class Vocabulary:
    """The rule, alias and ranking tables, loaded lazily from ``sources``."""

    def __init__(self, sources: Sources) -> None:
        self.sources = sources

    @shared_property
    def rules(self) -> Rules:
        return Rules.load(self.sources.read(RULES))

    @shared_property
    def labels(self) -> Labels:
        return Labels(self.sources.read(ALIASES), self.sources.read(RANKING))

    def with_result(
        self, prepared_df: DataFrame, rule_sets: Sequence[str], fallback_expr: str
    ) -> DataFrame:
        """Apply the rules to the output of ``prepare_text`` and look up each row's label entry.

        Adds ``rule_label`` (null if no rule matches), ``raw_result`` (that label, or else ``fallback_expr``)
        and the columns from ``Labels.with_entry``. If the whole vocabulary is inlined in the query plan,
        each rule's entry is precomputed, and only unmatched text is cleaned and looked up.
        """
        rules, labels = self.rules, self.labels
        if not isinstance(rules, CompiledRules) or labels.entries is None:
            matched_df = rules.with_winner(prepared_df, "rule_label", *rule_sets)
            return labels.with_entry(
                with_columns(
                    matched_df, raw_result=f"coalesce(rule_label, {fallback_expr})"
                )
            )

        outcomes, index_expr = rules.numbered_outcomes(*rule_sets)
        outcomes_expr = constant(
            [
                {**outcome._asdict(), "entry": labels.entries.get(outcome.key)}
                for outcome in outcomes
            ],
            f"ARRAY<STRUCT<label: STRING, result: STRING, entry: {ENTRY_TYPE}>>",
        )
        results_df = with_columns(
            with_columns_split_codegen(
                prepared_df,
                ruled=f"get({outcomes_expr}, {index_expr})",
                unruled=fallback_expr,
            ),
            rule_label="ruled.label",
            raw_result="coalesce(ruled.label, unruled)",
            result=f"coalesce(ruled.result, {cleaned('unruled')})",
        )
        keyed_df = with_columns(
            results_df, result_key=f"if(rule_label IS NULL, {folded('result')}, NULL)"
        )
        return with_columns_split_codegen(
            keyed_df,
            entry=f"if(result_key IS NULL, ruled.entry, {labels.probe('result_key')})",
        )
