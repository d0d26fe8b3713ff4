"""Ordered string aggregation that avoids holding each group's rows in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duesight.operators.relational import project


def concat_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text_expr: str,
    separator: str,
) -> DataFrame:
    """Return the concatenated ``text`` and ``items`` count per group. ``keys`` must be non-null.

    Values are sorted by ``order_by``, then by text; nulls become empty strings. Spark sorts the rows,
    spilling to disk if needed, and streams them in batches. Only a group's partial result is buffered.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        key_changes = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
        )
        group_offsets = np.flatnonzero(np.append(True, key_changes))
        text_lists = pa.ListArray.from_arrays(
            np.append(group_offsets, len(batch)), batch["text"]
        )
        concatenated = pc.binary_join(
            text_lists, pa.scalar(separator, batch["text"].type)
        )
        groups = (
            batch.select(keys).take(group_offsets).append_column("text", concatenated)
        )
        return groups.append_column(
            "items", np.add.reduceat(batch["items"].to_numpy(), group_offsets)
        )

    def aggregate_partition(batches):
        pending = []
        for groups in map(aggregate_batch, filter(len, batches)):
            last_group = groups[-1:]
            if (
                not (pending or [groups[:1]])[0]
                .select(keys)
                .equals(last_group.select(keys))
            ):
                yield aggregate_batch(pa.concat_batches([*pending, groups[:-1]]))
                pending = []
            pending.append(last_group)
        if pending:
            yield aggregate_batch(pa.concat_batches(pending))

    items_df = project(df, *keys, *order_by, text=f"coalesce({text_expr}, '')")
    sorted_df = items_df.repartition(*keys).sortWithinPartitions(
        *keys, *order_by, "text"
    )
    counted_df = project(sorted_df, *keys, "text", items="1L")
    return counted_df.mapInArrow(aggregate_partition, counted_df.schema.toNullable())
