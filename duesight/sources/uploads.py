"""Ingest account uploads from CSV files and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from duesight.functions.text import is_blank
from duesight.operators.relational import with_columns, project, union_by_name
from duesight.sources.formats import read_options
from duesight.sources.schemas import LIVE_UPLOADS
from duesight.sources.store import AppendTable
from duesight.streaming.runner import create_file_stream_reader, for_each_batch

# Read every declared column as a string, so that one unparseable value does not fail the whole row.
# The last column is the corrupt record column: it holds the raw text of rows with the wrong field count.
FILE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*LIVE_UPLOADS.columns, "malformed")]
)
VALIDATED_SCHEMA = LIVE_UPLOADS.schema.add("verdict", StringType())


def validate_uploads(raw_df: DataFrame) -> DataFrame:
    """Cast string columns to the upload schema and add a ``verdict``. Failed casts become null."""
    typed_df = project(
        raw_df,
        "malformed",
        **{
            name: f"try_cast({name} AS {data_type.simpleString()})"
            for name, data_type in LIVE_UPLOADS.columns.items()
        },
    )
    return with_columns(
        typed_df,
        verdict=f"""CASE WHEN {is_blank('disbursementid')} THEN 'no_account'
                         WHEN bankmstid IS NULL THEN 'no_bank'
                         WHEN inserted_date IS NULL THEN 'no_time'
                         WHEN emiamount IS NULL THEN 'bad_amount'
                         WHEN malformed IS NOT NULL THEN 'malformed'
                         ELSE 'accepted' END""",
    ).drop("malformed")


class UploadIngest:
    """Incrementally ingests upload files into ``accepted`` and ``quarantine`` tables under ``folder``.

    A checkpoint in the same folder tracks processed files, so loading an input path again only
    ingests new files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.accepted = AppendTable(spark, f"{folder}/accepted", LIVE_UPLOADS.schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", VALIDATED_SCHEMA)

    def load(self, input_path: str) -> None:
        """Load the CSV files in ``input_path`` that have not been loaded yet."""
        reader = create_file_stream_reader(self.spark, FILE_SCHEMA).options(
            **read_options("csv")
        )
        raw_df = reader.csv(
            input_path, mode="PERMISSIVE", columnNameOfCorruptRecord="malformed"
        )
        for_each_batch(
            validate_uploads(raw_df), self._store, self.folder
        ).awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return all records loaded so far, each with its validation verdict."""
        return union_by_name(
            [
                with_columns(self.accepted.read(), verdict="'accepted'"),
                self.quarantine.read(),
            ]
        )

    def _store(self, validated_df: DataFrame, load_id: str) -> None:
        validated_df.persist()
        try:
            self.accepted.append(validated_df.filter("verdict = 'accepted'"), load_id)
            self.quarantine.append(
                validated_df.filter("verdict <> 'accepted'"), load_id
            )
        finally:
            validated_df.unpersist()
