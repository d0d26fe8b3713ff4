"""Handle schema drift by conforming feeds to a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from duesight.errors import SourceError
from duesight.functions.values import quote_identifier, literal
from duesight.operators.relational import union_by_name
from duesight.sources.schemas import TableSpec


def resolve_columns(table: TableSpec, source_columns: Iterable[str]) -> dict[str, str]:
    """Map each declared column to a source column, matching its name or alias case-insensitively.

    Missing optional columns are omitted. Missing required columns and ambiguous matches raise ``SourceError``.
    """
    source_columns = list(source_columns)
    resolved = {}
    for column in table.columns:
        for candidate in (column, table.spellings.get(column)):
            matches = [name for name in source_columns if name.lower() == candidate]
            if len(matches) > 1:
                raise SourceError(
                    f"{table.name}: columns {matches} differ only in case"
                )
            if matches:
                resolved[column] = matches[0]
                break
    missing = [
        name
        for name in table.columns
        if name not in resolved and name not in table.optional
    ]
    if missing:
        raise SourceError(
            f"{table.name} lacks the required columns {missing}; it has {source_columns}"
        )
    return resolved


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select, rename and cast columns to match the table's schema. Missing optional columns become null."""
    if df.schema == table.schema:
        return df
    source_names = {
        column: quote_identifier(name)
        for column, name in resolve_columns(table, df.columns).items()
    }
    return df.selectExpr(
        *(
            f"CAST({source_names.get(column, 'NULL')} AS {data_type.simpleString()}) AS {column}"
            for column, data_type in table.columns.items()
        )
    )


def union_feeds(feeds: Mapping[str, DataFrame], table: TableSpec) -> DataFrame:
    """Conform the feeds to the table's schema and union them, tagging each row with its ``feed``."""
    return union_by_name(
        conform_to_schema(df, table).selectExpr(f"{literal(name)} AS feed", "*")
        for name, df in feeds.items()
    )
