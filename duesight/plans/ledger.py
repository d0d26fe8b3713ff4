"""A payment ledger that tracks reversals, so that bounced payments are not counted as collections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.errors import DataCheckError
from duesight.functions.values import one_of
from duesight.operators.relational import union_by_name
from duesight.operators.reversals import pair_reversals
from duesight.session import checkpoint, map_concurrently
from duesight.sources.publication import OutputPublisher
from duesight.sources.schemas import PAYMENTS
from duesight.sources.tables import Sources

# The payment states written to each output partition.
STATES_BY_PARTITION = {
    "standing": ("standing",),
    "paired": ("reversed", "reversal"),
    "quarantined": ("unmatched", "unusable"),
}


class PaymentLedger:
    """All payments with their state, stored as Parquet at ``<path>/current/rows=<partition>``."""

    def __init__(self, sources: Sources, path: str) -> None:
        self.sources = sources
        self._output = OutputPublisher(sources.spark, path)

    def publish(self) -> str:
        """Replace all three partitions together, and return their folder.

        Nothing is published unless the written row count and total amount reconcile with the source.
        """
        payments = self.sources.read(PAYMENTS)
        payments = checkpoint(payments) if self.sources.read_once else payments
        ledger = checkpoint(pair_reversals(payments))

        def write(folder: str) -> None:
            def write_partition(partition: str) -> DataFrame:
                ledger.filter(
                    one_of("state", STATES_BY_PARTITION[partition])
                ).write.parquet(f"{folder}/rows={partition}")
                return self.sources.spark.read.schema(ledger.schema).parquet(
                    f"{folder}/rows={partition}"
                )

            written = union_by_name(
                map_concurrently(
                    self.sources.spark, write_partition, STATES_BY_PARTITION
                )
            )
            actual, expected = map_concurrently(
                self.sources.spark, _format_totals, [written, payments]
            )
            if actual != expected:
                raise DataCheckError(
                    f"the ledger holds {actual}, but the payments are {expected}"
                )

        return self._output.replace(write)

    def read(self, *partitions: str) -> DataFrame:
        """Read the given partitions (keys of ``STATES_BY_PARTITION``), or all of them by default."""
        folder = self._output.current()
        return union_by_name(
            self.sources.spark.read.parquet(f"{folder}/rows={name}")
            for name in partitions or STATES_BY_PARTITION
        )


def _format_totals(payments: DataFrame) -> str:
    row_count, total_amount = payments.selectExpr(
        "count(*)", "sum(collectedamt)"
    ).first()
    return f"{row_count} rows of {total_amount} in all"
