"""Run checkpointed streaming queries that can restart without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from duesight.errors import DataCheckError
from duesight.sources.files import list_folder, touch
from duesight.sources.schemas import TableSpec
from duesight.sources.store import AppendTable

_STREAM_ID_MARKER_PREFIX = "_stream-"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a reader for unprocessed files of any age. By default Spark skips files over a week old."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_stream(
    spark: SparkSession,
    table: TableSpec,
    input_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` using the table's declared schema."""
    reader = create_file_stream_reader(spark, table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def start_checkpointed_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    ``every`` is the trigger interval, such as '1 minute'; without it the query processes the available
    data and stops. A marker file in ``folder`` records the query ID. If that query's checkpoint is lost,
    ``DataCheckError`` is raised, since batch IDs would reset and new batches be mistaken for replays.
    """
    checkpoint_path = f"{folder}/progress"
    known_ids = [
        path.rpartition(_STREAM_ID_MARKER_PREFIX)[2]
        for path in list_folder(spark, folder, f"{_STREAM_ID_MARKER_PREFIX}*")
    ]
    if known_ids and known_ids != _read_stream_ids(spark, checkpoint_path):
        raise DataCheckError(
            f"the progress of the stream that filled {folder} is not at {checkpoint_path}"
        )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    if not known_ids:
        touch(spark, f"{folder}/{_STREAM_ID_MARKER_PREFIX}{query.id}")
    return query


def _read_stream_ids(spark: SparkSession, checkpoint_path: str) -> list[str]:
    metadata_paths = list_folder(spark, checkpoint_path, "metadata")
    return [
        row.id for row in spark.read.schema("id STRING").json(metadata_paths).collect()
    ]


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``write_batch`` with each batch's new or updated rows and a load ID that is stable on replay."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
    )
    return start_checkpointed_query(
        stream.sparkSession, writer.outputMode(output_mode), folder, every
    )


def append_each_batch(
    stream: DataFrame, table: AppendTable, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to ``table`` exactly once. Supports stateful streams."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            replay_batch(batch_df)
        else:
            table.append(batch_df, load_id)

    return for_each_batch(stream, write_batch, folder, every, "append")


def replay_batch(batch_df: DataFrame) -> None:
    """Run an already written batch to the noop sink, since Spark only commits state when it executes."""
    batch_df.write.format("noop").mode("append").save()
