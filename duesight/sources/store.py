"""Versioned Parquet tables with atomic commits and idempotent loads.

Each write goes to a new numbered folder and is committed by creating a marker file, so readers
never see partial writes and a failed job leaves the table unchanged. Nothing is overwritten or
deleted: newer commits supersede older ones, and ``superseded`` lists the folders that a
retention policy may expire. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from duesight.errors import MissingTableError
from duesight.functions.values import literal
from duesight.operators.relational import (
    aggregate,
    with_columns,
    null_safe_filter_join,
    union_by_name,
)
from duesight.session import checkpoint
from duesight.sources.files import list_folder, touch

logger = logging.getLogger(__name__)

_COMMIT_MARKER_PREFIX = "_committed-"


class Commit(NamedTuple):
    """Metadata for a committed write."""

    number: int
    load_id: str
    path: str


class VersionedTable:
    """A table stored as numbered commits. Subclasses define how commits are combined on read."""

    _prefix = "commit="

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        commits = []
        for marker in list_folder(
            self.spark, self.path, f"{self._prefix}*/{_COMMIT_MARKER_PREFIX}*"
        ):
            _, folder, marker_name = marker.rsplit("/", 2)
            load_id = unquote(marker_name.removeprefix(_COMMIT_MARKER_PREFIX))
            commits.append(
                Commit(self._number(folder), load_id, f"{self.path}/{folder}")
            )
        return sorted(commits)

    def has_load(self, load_id: str) -> bool:
        marker_pattern = (
            f"{self._prefix}*/{_COMMIT_MARKER_PREFIX}{quote(load_id, safe='')}"
        )
        return bool(list_folder(self.spark, self.path, marker_pattern))

    def superseded(self) -> list[str]:
        """Return the paths of commits that readers no longer need.

        Commit markers also deduplicate loads, so retain each one while its load could be replayed.
        """
        commits = self.commits()
        live_commits = self._live(commits)
        return [commit.path for commit in commits if commit not in live_commits]

    def _live(self, commits: list[Commit]) -> list[Commit]:
        return commits

    def _live_commits(self) -> list[Commit]:
        live_commits = self._live(self.commits())
        if not live_commits:
            raise MissingTableError(f"nothing has been written to {self.path}")
        return live_commits

    def _number(self, folder: str) -> int:
        digits = folder.rsplit("/", 1)[-1].removeprefix(self._prefix)
        return int(digits) if digits.isdecimal() else 0

    def _commit(self, load_id: str, write_fn: Callable[[str], None]) -> str:
        existing_numbers = map(
            self._number, list_folder(self.spark, self.path, f"{self._prefix}*")
        )
        folder = f"{self.path}/{self._prefix}{max(existing_numbers, default=0) + 1:06d}"
        write_fn(folder)
        touch(self.spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{quote(load_id, safe='')}")
        logger.info("committed %s %s", folder, load_id)
        return folder

    def _scan(
        self, commits: list[Commit], schema: StructType | None = None
    ) -> DataFrame:
        """Read ``commits``, with each row's commit number in the ``commit`` partition column."""
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(
                StructType([*schema, StructField("commit", IntegerType())])
            )
        return reader.parquet(*(commit.path for commit in commits))


class AppendTable(VersionedTable):
    """An append-only table that commits each load at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows``, unless ``load_id`` has already been committed."""
        if not self.has_load(load_id):
            self._commit(load_id, rows.select(*self.schema.names).write.parquet)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first load."""
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._scan(commits, self.schema).select(*self.schema.names)


class UpsertTable(VersionedTable):
    """A merge-on-read table with one current row per key. Key matching is null-safe.

    Each load writes only changed rows, and reads return the latest row per key. After
    ``compact_after`` loads have accumulated, they are compacted into a full snapshot.

    ``dated_by`` optionally names a date or timestamp column that never decreases for a key. Files
    are sorted by it, so that loads of recent rows benefit from data skipping.
    """

    _FULL_COPY = "(full copy)"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.dated_by = dated_by
        self.compact_after = compact_after
        self._written_schema: StructType | None = None

    def upsert(self, rows: DataFrame, load_id: str, removed: str = "false") -> None:
        """Upsert ``rows`` (one per key) once per ``load_id``. Rows matching ``removed`` delete their key."""
        commits = self.commits()
        if any(commit.load_id == load_id for commit in commits):
            return
        self._write(rows, load_id, removed)
        if len(self._live(commits)) >= self.compact_after:
            self.compact()

    def merge(
        self, load: DataFrame, load_id: str, fold: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``load`` with the existing rows that have matching keys, once per ``load_id``.

        ``fold`` must reduce a DataFrame with the table's schema to one row per key.
        """
        if self.has_load(load_id):
            return
        updates_df = fold(load)
        if self.commits():
            updates_df = checkpoint(updates_df)
            since = None
            if self.dated_by in self.keys:
                since = (
                    aggregate(updates_df, [], since=f"min({self.dated_by})")
                    .first()
                    .since
                )
            updates_df = fold(
                union_by_name(
                    [updates_df, self.read(updates_df.select(*self.keys), since)]
                )
            )
        self.upsert(updates_df, load_id)

    def compact(self) -> None:
        """Write the current rows as a full snapshot, which supersedes all earlier commits."""
        self._write(self.read(), self._FULL_COPY, removed="false")

    def read(
        self, matching: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in ``matching``.

        If ``since`` is given, rows with an earlier ``dated_by`` value are excluded.
        """
        commits = self._live_commits()
        rows = self._scan(commits, self._written_schema)
        columns = [
            column for column in rows.columns if column not in ("commit", "_removed")
        ]
        if since is not None:
            rows = rows.filter(
                f"{self.dated_by} >= {literal(since)} OR {self.dated_by} IS NULL OR _removed"
            )
        if matching is not None:
            rows = null_safe_filter_join(rows, matching, "left_semi")
        if len(commits) > 1:
            value_columns = ", ".join(
                column for column in [*columns, "_removed"] if column not in self.keys
            )
            latest_df = aggregate(
                rows, self.keys, newest=f"max_by(struct({value_columns}), commit)"
            )
            rows = latest_df.select(*self.keys, "newest.*")
        return rows.filter("NOT _removed").select(*columns)

    def _write(self, rows: DataFrame, load_id: str, removed: str) -> None:
        output_df = with_columns(rows, _removed=f"({removed}) IS TRUE")
        if self.dated_by:
            output_df = output_df.sortWithinPartitions(self.dated_by)
        self._commit(load_id, output_df.write.parquet)
        self._written_schema = output_df.schema

    def _live(self, commits: list[Commit]) -> list[Commit]:
        snapshot_indices = (
            i for i, commit in enumerate(commits) if commit.load_id == self._FULL_COPY
        )
        return commits[max(snapshot_indices, default=0) :]
