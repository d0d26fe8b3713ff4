"""Label lookups against the alias and ranking tables.

Labels are normalised with ``folded`` for comparison. Aliases apply before ranking and do not chain.
Duplicate aliases resolve to the first listed; duplicate ranking entries to the lowest rank, then category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from duesight.functions.ordering import first_by, lowest
from duesight.functions.text import cleaned, folded
from duesight.functions.values import constant
from duesight.operators.relational import (
    aggregate,
    with_columns,
    with_columns_split_codegen,
    lookup_join,
    project,
    union_by_name,
)

# Lookups within both limits are inlined in the query plan as literals. Larger ones use a join.
MAX_INLINE_LABELS = 500
MAX_INLINE_LABEL_LENGTH = 1_000

# Schema of a label's lookup entry; fields that do not apply are null.
_ENTRY_FIELDS = {
    "alias_label": "STRING",  # display label set by the alias
    "rank_name": "STRING",  # ranking label set by the alias
    "ranked_label": "STRING",  # label as spelled in the resolved ranking entry
    "rank_val": "DOUBLE",
    "category": "STRING",
    "listed_label": "STRING",  # label as first spelled in the ranking table, ignoring aliases
    "own_rank": "DOUBLE",  # rank of the label itself, ignoring aliases
    "own_category": "STRING",
}
ENTRY_TYPE = (
    "STRUCT<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in _ENTRY_FIELDS.items())
    + ">"
)

_RANKING_ORDER = ("rank_val", "category", "entry_no")


def _union_label_lists(aliases: DataFrame, ranking: DataFrame) -> DataFrame:
    """Union the alias and ranking tables and add the normalised ``label_key`` and ``rank_key``."""
    return with_columns(
        union_by_name([aliases, ranking]),
        label_key=folded("coalesce(raw_disposition, disposition)"),
        rank_key=folded("coalesce(ranking_disposition, disposition)"),
    )


def _build_label_entries(labels: DataFrame) -> DataFrame:
    """Return one row per normalised label, with its ``entry`` and its alias and ranking row counts."""
    best_entry = first_by([], [*_RANKING_ORDER, "disposition"], "entry_no IS NOT NULL")
    labels_by_key = aggregate(
        with_columns(labels, target=f"{best_entry} OVER (PARTITION BY rank_key)"),
        ["label_key"],
        alias_rows="count(alias_no)",
        ranking_rows="count(entry_no)",
        alias="min_by(struct(normalized_disposition, ranking_disposition, target), alias_no)",
        own="min_by(target, entry_no)",
        listed_label="min_by(disposition, entry_no)",
    )
    entry = """struct(alias.normalized_disposition, alias.ranking_disposition, target.disposition,
                      target.rank_val, target.category, listed_label, own.rank_val, own.category)"""
    return project(
        with_columns(labels_by_key, target="if(alias IS NULL, own, alias.target)"),
        "label_key",
        "alias_rows",
        "ranking_rows",
        entry=f"CAST({entry} AS {ENTRY_TYPE})",
    )


def _build_local_entries(rows: list[Row]) -> dict[str, dict]:
    """Driver-side ``_build_label_entries`` for small lookups; ``rows`` must be sorted by precedence."""
    ranking_rows = [row for row in rows if row.entry_no is not None]
    aliases_by_key = {
        row.label_key: row for row in reversed(rows) if row.alias_no is not None
    }
    ranking_by_key = {row.label_key: row for row in reversed(ranking_rows)}
    entries = {row.label_key: {} for row in rows}
    for row in sorted(ranking_rows, key=lambda row: row.entry_no):
        entries[row.label_key].setdefault("listed_label", row.disposition)
    for key, entry in entries.items():
        if direct_match := ranking_by_key.get(key):
            entry.update(
                own_rank=direct_match.rank_val, own_category=direct_match.category
            )
        if alias := aliases_by_key.get(key):
            entry.update(
                alias_label=alias.normalized_disposition,
                rank_name=alias.ranking_disposition,
            )
        if target := ranking_by_key.get(alias.rank_key if alias else key):
            entry.update(
                ranked_label=target.disposition,
                rank_val=target.rank_val,
                category=target.category,
            )
    return entries


def build_label_overview(aliases: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return each label's display name, rank and row counts, so maintainers can spot duplicates."""
    return _build_label_entries(_union_label_lists(aliases, ranking)).selectExpr(
        "label_key",
        "coalesce(entry.alias_label, entry.ranked_label) AS shown_label",
        "entry.rank_val",
        "entry.category",
        "alias_rows",
        "ranking_rows",
    )


class Labels:
    """A lookup over the alias and ranking tables that can be applied to any DataFrame.

    Small lookups are inlined in the plan as a hash table; ``entries`` is then keyed by normalised label.
    """

    def __init__(
        self,
        aliases: DataFrame,
        ranking: DataFrame,
        max_inline: int = MAX_INLINE_LABELS,
    ) -> None:
        self._lists = _union_label_lists(aliases, ranking)
        precedence = ", ".join(map(lowest, ("alias_no", *_RANKING_ORDER)))
        labels = with_columns(
            self._lists, key_hash="hash(label_key)", precedence=f"struct({precedence})"
        )
        rows = labels.orderBy("precedence").limit(max_inline + 1).collect()
        self.entries = None
        if len(rows) <= max_inline and all(
            len(row.label_key) <= MAX_INLINE_LABEL_LENGTH for row in rows
        ):
            self.entries = _build_local_entries(rows)
            self._buckets = [{} for _ in range(len(self.entries) + 1)]
            for row in rows:
                self._buckets[row.key_hash % len(self._buckets)][row.label_key] = (
                    self.entries[row.label_key]
                )

    def probe(self, key: str) -> str:
        """Return SQL that looks up column ``key`` in the inlined hash table, scanning only one bucket."""
        keys = constant([[*bucket] for bucket in self._buckets], "ARRAY<ARRAY<STRING>>")
        entries = constant(
            [[*bucket.values()] for bucket in self._buckets],
            f"ARRAY<ARRAY<{ENTRY_TYPE}>>",
        )
        bucket = f"pmod(hash({key}), {len(self._buckets)})"
        return f"get(get({entries}, {bucket}), CAST(array_position(get({keys}, {bucket}), {key}) AS INT) - 1)"

    def with_entry(self, outcomes: DataFrame) -> DataFrame:
        """Add ``result`` (the cleaned ``raw_result``) and its lookup ``entry``."""
        return self.look_up(
            with_columns(outcomes, result=cleaned("raw_result")), "result"
        )

    def look_up(self, df: DataFrame, label: str, into: str = "entry") -> DataFrame:
        """Add the lookup entry for ``label``, or null if it is in neither table."""
        return self.look_up_key(df, folded(label), into)

    def look_up_key(self, df: DataFrame, key: str, into: str = "entry") -> DataFrame:
        """Add the lookup entry whose normalised label exactly matches ``key``."""
        keyed_df = with_columns(df, label_key=key)
        if self.entries is not None:
            return with_columns_split_codegen(
                keyed_df, **{into: self.probe("label_key")}
            ).drop("label_key")
        entries = project(
            _build_label_entries(self._lists), "label_key", **{into: "entry"}
        )
        return lookup_join(keyed_df.drop(into), entries, ["label_key"]).drop(
            "label_key"
        )
