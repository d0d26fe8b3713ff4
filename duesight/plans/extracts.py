"""Land the extracts that one report run needs, for example to reduce load on the source database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duesight.functions.values import literal
from duesight.operators.accounts import get_allocated_loans
from duesight.operators.attempts import CHANNELS
from duesight.operators.relational import aggregate, project, union_by_name
from duesight.plans.scope import Scope
from duesight.session import map_concurrently
from duesight.sources import schemas
from duesight.sources.publication import OutputPublisher
from duesight.sources.tables import Sources

# Maps a table name to the name of its prior-period extract.
PRIOR_EXTRACTS = {
    schemas.VOICE_CALLS.name: "voice_prior",
    schemas.CHAT_SENDS.name: "chat_prior",
}


class Extract(NamedTuple):
    """The rows of a table that a run needs, and the name of their landing folder."""

    name: str
    table: schemas.TableSpec
    rows: DataFrame


def build_scoped_extracts(scope: Scope) -> list[Extract]:
    """Build extracts for the nine scoped source tables and the prior period's voice calls and messages."""
    live_uploads = scope.rows(schemas.LIVE_UPLOADS)
    scoped_tables = (
        schemas.LIVE_UPLOADS,
        schemas.ARCHIVED_UPLOADS,
        *(channel.table for channel in CHANNELS),
        schemas.CHAT_MESSAGES,
        schemas.PAYMENTS,
    )
    return [
        *(
            Extract(table.name, table, _drop_unpopulated_reply_flag(scope.rows(table)))
            for table in scoped_tables
        ),
        Extract(
            schemas.LOANS.name,
            schemas.LOANS,
            get_allocated_loans(scope.rows(schemas.LOANS), live_uploads),
        ),
        Extract(schemas.RESPONSES.name, schemas.RESPONSES, scope.responses),
        Extract(
            PRIOR_EXTRACTS[schemas.VOICE_CALLS.name],
            schemas.VOICE_CALLS,
            scope.prior_calls,
        ),
        Extract(
            PRIOR_EXTRACTS[schemas.CHAT_SENDS.name],
            schemas.CHAT_SENDS,
            scope.prior_messages,
        ),
    ]


def _drop_unpopulated_reply_flag(df: DataFrame) -> DataFrame:
    """Drop the reply flag column if it is entirely null, as only some feeds populate it."""
    flag_column = "received_after_send"
    return (
        df.drop(flag_column)
        if flag_column in df.columns and df.dropna(subset=flag_column).isEmpty()
        else df
    )


def land_extracts(scope: Scope, folder: str) -> DataFrame:
    """Write each extract to its own folder, replacing any previous output, and return a manifest.

    The manifest describes the written files: row count, distinct key count and time range per extract.
    """
    spark = scope.sources.spark

    def land_extract(extract: Extract) -> DataFrame:
        path = OutputPublisher(spark, f"{folder}/{extract.name}").replace(
            extract.rows.write.parquet
        )
        return project(
            spark.read.schema(extract.table.schema).parquet(path),
            extract_name=literal(extract.name),
            key=f"CAST({extract.table.key} AS STRING)",
            time=extract.table.time or "CAST(NULL AS TIMESTAMP_NTZ)",
            written="true",
        )

    extracts = build_scoped_extracts(scope)
    # Add a placeholder row per extract so that empty extracts still appear in the manifest.
    names = ", ".join(literal(extract.name) for extract in extracts)
    placeholders = spark.sql(f"SELECT explode(array({names})) AS extract_name")
    per_key = aggregate(
        union_by_name([*map_concurrently(spark, land_extract, extracts), placeholders]),
        ["extract_name", "key"],
        row_count="count(written)",
        first_time="min(time)",
        last_time="max(time)",
    )
    return aggregate(
        per_key,
        ["extract_name"],
        row_count="sum(row_count)",
        distinct_keys="count(key)",
        first_time="min(first_time)",
        last_time="max(last_time)",
    )


class ExtractSources(Sources):
    """Sources backed by landed extracts, for rerunning the report with the same request."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def read(self, table: schemas.TableSpec) -> DataFrame:
        names = filter(None, [table.name, PRIOR_EXTRACTS.get(table.name)])
        paths = [
            OutputPublisher(self.spark, f"{self.folder}/{name}").current()
            for name in names
        ]
        return self.spark.read.schema(table.schema).parquet(*paths)
