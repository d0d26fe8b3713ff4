"""Parquet, JSON and CSV readers and writers, configured for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duesight.errors import InvalidRequestError

FORMATS = ("parquet", "json", "csv")

_TIME_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    **_TIME_FORMATS,
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIME_FORMATS, "ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}


def validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise InvalidRequestError(
            f"the format must be one of {FORMATS}, not {file_format!r}"
        )


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    validate_format(file_format)
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options for files written by ``write_files``. Malformed records fail the read.

    Each CSV file's line ending (LF or CRLF) is detected from its header.
    """
    validate_format(file_format)
    options = {**_WRITE_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # Spark reads any string equal to nullValue as null, so use a sentinel that never occurs in the data.
        options.update(nullValue=uuid.uuid4().hex, multiLine="true")
        # Validate the header against the schema, and treat NUL as data rather than an escape character.
        options.update(enforceSchema="false", charToEscapeQuoteEscaping='"')
    return options


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_files``."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(**read_options(file_format)).load(path)
