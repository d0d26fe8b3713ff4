"""Input table sources backed by Parquet files, a catalog or existing DataFrames."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duesight.errors import MissingTableError
from duesight.functions.values import quote_identifier, literal
from duesight.request import Period
from duesight.sources.conform import conform_to_schema
from duesight.sources.files import read_footer_columns
from duesight.sources.schemas import TableSpec


def build_scope_filter(table: TableSpec, bank: int, period: Period) -> str:
    """Build a SQL predicate from whichever of the bank and period filters apply to the table."""
    conditions = []
    if table.has_bank:
        conditions.append(f"bankmstid = {literal(bank)}")
    if table.limited_by_period:
        conditions.append(period.holds(table.time))
    return " AND ".join(conditions) or "true"


class Sources(ABC):
    """Base class for reading input tables conformed to their declared schemas."""

    # Whether a run should fetch each table only once, because reads are expensive or not repeatable.
    read_once = False

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: TableSpec) -> DataFrame:
        """Read the full table. Raises ``MissingTableError`` if it does not exist."""

    def read_scope(self, table: TableSpec, bank: int, period: Period) -> DataFrame:
        """Read the rows that match the ``build_scope_filter`` predicate."""
        return self.read(table).filter(build_scope_filter(table, bank, period))


class LakeSources(Sources):
    """Base class for data lake tables that Spark scans directly.

    For tables partitioned by event date, set ``day_partition`` to the partition column to prune
    partitions outside the request's period.
    """

    def __init__(self, spark: SparkSession, day_partition: str | None = None) -> None:
        super().__init__(spark)
        self.day_partition = day_partition

    @abstractmethod
    def _stored(self, table: TableSpec) -> DataFrame:
        """Read the raw table, including any partition columns."""

    def read(self, table: TableSpec) -> DataFrame:
        return conform_to_schema(self._stored(table), table)

    def read_scope(self, table: TableSpec, bank: int, period: Period) -> DataFrame:
        raw_df = self._stored(table)
        if table.limited_by_period and self.day_partition in raw_df.columns:
            date_range = f"BETWEEN {literal(period.start)} AND {literal(period.end)}"
            raw_df = raw_df.filter(
                f"{quote_identifier(self.day_partition)} {date_range}"
            )
        return conform_to_schema(raw_df, table).filter(
            build_scope_filter(table, bank, period)
        )


class ParquetSources(LakeSources):
    """Reads each table from a file or folder named ``<table>.parquet`` under ``folder``.

    Columns are matched case-insensitively against the declared names and their aliases, and a missing
    required column is an error. Set ``drifted`` if column types may also differ from the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        drifted: bool = False,
        day_partition: str | None = None,
    ) -> None:
        super().__init__(spark, day_partition)
        self.folder = str(folder).rstrip("/")
        self.drifted = drifted

    def _stored(self, table: TableSpec) -> DataFrame:
        path = f"{self.folder}/{table.name}.parquet"
        try:
            df = self.spark.read.schema(table.schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(f"{table.name} is not at {path}") from error
            raise
        # An explicit schema avoids a schema inference job, but silently reads missing columns as null.
        expected_columns = {
            name for name in table.columns if name not in table.optional
        } | {*table.spellings}
        if self.drifted or expected_columns - {
            *map(str.lower, read_footer_columns(df) or expected_columns)
        }:
            return self.spark.read.parquet(path)
        return df


class CatalogSources(LakeSources):
    """Reads tables from the session catalog. ``namespace`` defaults to the current namespace."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        *,
        day_partition: str | None = None,
    ) -> None:
        super().__init__(spark, day_partition)
        self.namespace = namespace

    def _stored(self, table: TableSpec) -> DataFrame:
        name = f"{self.namespace}.{table.name}" if self.namespace else table.name
        if not self.spark.catalog.tableExists(name):
            raise MissingTableError(f"the catalog has no table {name}")
        return self.spark.table(name)


class FrameSources(Sources):
    """Reads from caller-supplied DataFrames, keyed by table name."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
        super().__init__(spark)
        self.frames = frames

    def read(self, table: TableSpec) -> DataFrame:
        if table.name not in self.frames:
            raise MissingTableError(f"no DataFrame was given for {table.name}")
        return conform_to_schema(self.frames[table.name], table)


def create_empty_df(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    return spark.createDataFrame([], table.schema).limit(0)
