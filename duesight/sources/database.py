"""Read source tables from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from duesight.errors import MissingTableError, SourceError
from duesight.request import Period
from duesight.sources.conform import conform_to_schema, resolve_columns
from duesight.sources.schemas import TableSpec
from duesight.sources.tables import Sources

SETTINGS_PREFIX = "spark.duesight.jdbc."

# Maps logical table names to physical names in the loan system's database, where they differ.
DATABASE_TABLE_NAMES = {
    "loanmst": "LoanMst",
    "voicebot_history": "VoiceBotHistory",
    "whatsapp_history": "WhatsAppHistory",
    "blaster_history": "BlasterHistory",
    "responses": "Response",
    "whatsapp_messages": "WhatsApp_Messages",
    "payments": "Transactions",
}

# "Table not found" SQLSTATE codes for PostgreSQL, Derby, and MySQL or H2.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42S02")


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings. Fields that may contain a password are excluded from the repr."""

    url: str = field(repr=False)
    # Passed through to JDBC: ``user``, ``password`` and any of Spark's JDBC options.
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Number of range partitions per table, each read by its own task and connection.
    partitions: int = 8
    table_names: Mapping[str, str] = field(
        default_factory=lambda: dict(DATABASE_TABLE_NAMES)
    )

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseSettings:
        """Load settings from the Spark config keys under ``spark.duesight.jdbc.``.

        Recognizes ``url``, ``partitions`` and ``table.<logical name>``; other keys are passed to JDBC.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise SourceError(f"{SETTINGS_PREFIX}url is not set")
        table_names = {
            key.removeprefix("table."): options.pop(key)
            for key in list(options)
            if key.startswith("table.")
        }
        url = options.pop("url")
        partitions = int(options.pop("partitions", cls.partitions))
        return cls(url, options, partitions, {**DATABASE_TABLE_NAMES, **table_names})


class DatabaseSources(Sources):
    """JDBC source tables, read in parallel with the scope filters pushed down to the database."""

    read_once = True

    def __init__(
        self, spark: SparkSession, settings: DatabaseSettings | None = None
    ) -> None:
        super().__init__(spark)
        self.settings = settings or DatabaseSettings.from_session(spark)

    def read(self, table: TableSpec) -> DataFrame:
        columns = self._columns(table)
        return self._read_ranges(
            table, columns, "1 = 1", self._extent(table, columns, "1 = 1")
        )

    def read_scope(self, table: TableSpec, bank: int, period: Period) -> DataFrame:
        columns = self._columns(table)
        scope_filter = (
            f"{columns['bankmstid']} = {int(bank)}" if table.has_bank else "1 = 1"
        )
        if not table.limited_by_period:
            return self._read_ranges(
                table, columns, scope_filter, self._extent(table, columns, scope_filter)
            )
        start, end = period.bounds
        time_col = columns[table.time]
        scope_filter += f" AND {time_col} >= {_jdbc_literal(start)} AND {time_col} < {_jdbc_literal(end)}"
        return self._read_ranges(table, columns, scope_filter, (start, end))

    def _read_ranges(
        self,
        table: TableSpec,
        columns: Mapping[str, str],
        scope_filter: str,
        bounds: tuple,
    ) -> DataFrame:
        # Prefer partitioning by time, since the loan ID can be skewed by a hot key.
        range_filters = _build_range_predicates(
            columns[table.time or table.key], *bounds, self.settings.partitions
        )
        predicates = [
            f"{scope_filter} AND ({range_filter})" for range_filter in range_filters
        ]
        # Fetch timestamps as strings, since some JDBC drivers shift them by the JVM's time zone.
        timestamp_cols = (
            columns[name]
            for name, data_type in table.columns.items()
            if data_type == TimestampNTZType()
        )
        custom_schema = ", ".join(f"{name[1:-1]} STRING" for name in timestamp_cols)
        return conform_to_schema(
            self._load(
                table, self._name(table), predicates, customSchema=custom_schema
            ),
            table,
        )

    def _extent(
        self, table: TableSpec, columns: Mapping[str, str], scope_filter: str
    ) -> tuple:
        partition_col = columns[table.time or table.key]
        query = f"SELECT min({partition_col}) AS lo, max({partition_col}) AS hi FROM {self._name(table)}"
        return tuple(
            self._load(table, f"({query} WHERE {scope_filter}) extent").first()
        )

    def _name(self, table: TableSpec) -> str:
        parts = self.settings.table_names.get(table.name, table.name).split(".")
        return ".".join(map(_quote_identifier, parts))

    def _columns(self, table: TableSpec) -> dict[str, str]:
        source_columns = self._load(table, self._name(table)).columns
        return {
            column: _quote_identifier(name)
            for column, name in resolve_columns(table, source_columns).items()
        }

    def _load(
        self,
        table: TableSpec,
        relation: str,
        predicates: list[str] | None = None,
        **options: str,
    ) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", "fetchsize": "10000", **options}
        properties.update(self.settings.properties)
        try:
            return self.spark.read.jdbc(
                self.settings.url,
                relation,
                predicates=predicates,
                properties=properties,
            )
        except (Py4JJavaError, PySparkException) as error:
            sql_state, message = _root_cause(error)
            if sql_state in _TABLE_NOT_FOUND_SQLSTATES:
                raise MissingTableError(
                    f"the database has no table {self._name(table)}"
                ) from error
            raise SourceError(
                f"cannot read {table.name} from the database: {message}"
            ) from error


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _jdbc_literal(value: int | datetime) -> str:
    """Format an integer or timestamp as a SQL literal, using portable JDBC escape syntax for timestamps."""
    return (
        f"{{ts '{value.isoformat(sep=' ')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def _build_range_predicates(
    column: str,
    low: int | datetime | None,
    high: int | datetime | None,
    num_partitions: int,
) -> list[str]:
    """Split ``low`` to ``high`` into equal-width range predicates. Any value, including null, matches exactly one."""
    split_points = (
        []
        if low is None
        else sorted(
            {low + (high - low) * n // num_partitions for n in range(1, num_partitions)}
        )
    )
    if not split_points:
        return ["1 = 1"]
    bounds = [_jdbc_literal(point) for point in split_points]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in zip(bounds, bounds[1:])
        ),
        f"{column} >= {bounds[-1]}",
    ]


def _root_cause(error: Exception) -> tuple[str | None, str]:
    """Return the SQLSTATE and message of the underlying database error, or else ``(None, str(error))``."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause):
            return cause.getSQLState(), cause.getMessage()
        cause = cause.getCause()
    return None, str(error)
