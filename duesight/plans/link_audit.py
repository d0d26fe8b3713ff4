"""Split responses and payments into valid and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.quality.checks import check_row_count
from duesight.quality.links import AUDIT_COLUMNS, audit_payments, audit_responses
from duesight.session import checkpoint, map_concurrently
from duesight.sources.publication import OutputPublisher
from duesight.sources.schemas import (
    CHAT_SENDS,
    LOANS,
    PAYMENTS,
    RESPONSES,
    VOICE_CALLS,
    TableSpec,
)
from duesight.sources.tables import Sources

AUDITED_TABLES = (RESPONSES, PAYMENTS)


class LinkAudit:
    """Referential integrity audit, stored at ``<path>/current/table=<name>/rows=sound`` and ``rows=quarantined``."""

    def __init__(self, sources: Sources, path: str) -> None:
        self.sources = sources
        self._output = OutputPublisher(sources.spark, path)

    def run(self) -> str:
        """Audit both tables in full, replace all four outputs together, and return their folder.

        Nothing is published unless each table's written row count matches its source.
        """

        def write(folder: str) -> None:
            map_concurrently(
                self.sources.spark,
                lambda table: self._split(table, folder),
                AUDITED_TABLES,
            )

        return self._output.replace(write)

    def sound(self, table: TableSpec) -> DataFrame:
        """Read the rows that passed the audit, unchanged from the source."""
        return self.sources.spark.read.parquet(
            _partition_path(self._output.current(), table, "sound")
        )

    def quarantined(self, table: TableSpec) -> DataFrame:
        """Read the rows that failed the audit, with all source columns, the fault and the proposed loan."""
        return self.sources.spark.read.parquet(
            _partition_path(self._output.current(), table, "quarantined")
        )

    def _split(self, table: TableSpec, folder: str) -> None:
        read = self.sources.read
        source_df = checkpoint(read(table)) if self.sources.read_once else read(table)
        if table is PAYMENTS:
            audited = checkpoint(audit_payments(source_df, read(LOANS)))
        else:
            logs = {
                "voicebotqueueid": read(VOICE_CALLS),
                "whatsappqueueid": read(CHAT_SENDS),
            }
            audited = checkpoint(audit_responses(source_df, read(LOANS), logs))
        outputs_by_path = {
            _partition_path(folder, table, "sound"): audited.filter(
                "fault IS NULL"
            ).drop(*AUDIT_COLUMNS),
            _partition_path(folder, table, "quarantined"): audited.filter(
                "fault IS NOT NULL"
            ),
        }
        for path, df in outputs_by_path.items():
            df.write.parquet(path)
        written_count = sum(
            self.sources.spark.read.parquet(path).count() for path in outputs_by_path
        )
        check_row_count(written_count, source_df.count(), f"the audit of {table.name}")


def _partition_path(folder: str, table: TableSpec, kind: str) -> str:
    return f"{folder}/table={table.name}/rows={kind}"
