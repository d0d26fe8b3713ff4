"""Validate voice responses against call duration with a stream-stream join, in either arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duesight.functions.terms import IS_VALID_RESPONSE
from duesight.functions.values import literal
from duesight.operators.attempts import VOICE
from duesight.request import Policy
from duesight.sources.schemas import RESPONSES
from duesight.sources.store import AppendTable
from duesight.streaming.runner import append_each_batch

_CALL_KEY_COLUMNS = ["bankmstid", "voicebotqueueid"]
_RESPONSE_SCHEMA = StructType(
    [field for field in RESPONSES.schema if field.name != "whatsappqueueid"]
)


class ResponseValidator:
    """Emits valid responses whose call duration exceeds the policy's ``trusted_call_seconds``.

    Both sides of the join are buffered in Spark's state store, so each batch costs one lookup per
    row regardless of history size. Qualifying calls are deduplicated on the join key, so each
    response is emitted only once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy | None = None
    ) -> None:
        self.folder = folder
        self.policy = policy or Policy()
        self.table = AppendTable(spark, f"{folder}/table", _RESPONSE_SCHEMA)

    def start(
        self, responses: DataFrame, voice_log: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the responses and the call log."""
        duration_filter = f"callduration > {literal(self.policy.trusted_call_seconds)}"
        trusted_calls_df = (
            voice_log.filter(f"{VOICE.is_attempt} AND {duration_filter}")
            .select(*_CALL_KEY_COLUMNS)
            .dropna()
        )
        valid_df = (
            responses.filter(IS_VALID_RESPONSE)
            .select(*_RESPONSE_SCHEMA.names)
            .dropna(subset=_CALL_KEY_COLUMNS)
        )
        matched_df = valid_df.join(trusted_calls_df.dropDuplicates(), _CALL_KEY_COLUMNS)
        return append_each_batch(matched_df, self.table, self.folder, every)

    def read(self) -> DataFrame:
        """Return the validated responses."""
        return self.table.read()
