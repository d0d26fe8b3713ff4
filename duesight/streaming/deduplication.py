"""Deduplicate redelivered records in the outbound message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesight.sources.schemas import CHAT_SENDS
from duesight.sources.store import AppendTable
from duesight.streaming.runner import append_each_batch


class SendDeduplicator:
    """Drops exact duplicates, keeping the first occurrence. A resend that differs in any column is kept.

    Seen records are tracked in Spark's state store, so duplicates are detected however late they arrive,
    and each batch costs one lookup per record regardless of history size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = AppendTable(spark, f"{folder}/table", CHAT_SENDS.schema)

    def start(self, chat_log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query on the message feed."""
        deduplicated_df = chat_log.select(*CHAT_SENDS.columns).dropDuplicates()
        return append_each_batch(deduplicated_df, self.table, self.folder, every)

    def read(self) -> DataFrame:
        return self.table.read()
