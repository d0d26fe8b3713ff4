"""Pack tokenized documents into as few training sequences as possible, without truncation.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition whose sequence count meets a lower bound is *certified* optimal and is final.
For the rest, the underfilled sequences are shuffled into new partitions of the same size. Each of these
is repacked, keeps the new packing if it uses fewer sequences, and is checked against its bound. This
repeats until a round brings no improvement. Packing only uses piece lengths; the token ids stay in a
scratch table and are joined back once the placements are known.

Every lower bound uses the same dual feasible function, the one that is tightest on the whole corpus.
The bounds are therefore additive, and certified partitions are within one sequence each of the optimum.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from duesight.llm.arrays import RaggedArray, concat_ranges
from duesight.llm.bin_packing import DualFeasibleFunction, best_fit_decreasing
from duesight.llm.frames import ColumnPassthrough, require
from duesight.llm.runtime import map_groups, map_texts
from duesight.llm.tokenization import ENCODE_BYTES, encoder_for, share_vocabulary
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.scratch import Scratch

_PLACEMENT_SCHEMA = (
    "piece_no long, length long, sequence_id long, offset long, "
    "partition_no long, sequence_bound long, certified boolean"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 1024,
    partition_pieces: int = 30_000,
    max_repack_rounds: int | None = None,
) -> DataFrame:
    """Tokenize each document with the ``vocabulary`` file, append ``end_id``, and pack the result.

    Only documents longer than ``capacity`` tokens are split. The first piece may be shorter, and the
    rest are full length. Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length``, ``ids`` (little-endian 32-bit integers as bytes),
    ``ids_crc32``, and the columns added by ``place_pieces``.

    Null or empty text yields one piece containing only the end id. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    require(capacity > 0, "capacity must be positive")
    spark = documents.sparkSession
    encode_batch = partial(
        _encode_pieces,
        vocabulary=share_vocabulary(spark, vocabulary),
        end_id=end_id,
        capacity=capacity,
    )
    pieces = map_texts(
        project(
            ColumnPassthrough(documents, "doc_id", "text").rows,
            "text",
            doc_id="cast(doc_id AS bigint)",
        ),
        encode_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        ENCODE_BYTES,
    )
    numbered_df = with_columns(
        pieces, ids_crc32="crc32(ids)", piece_no="monotonically_increasing_id()"
    )
    pieces = Scratch(spark).save(numbered_df, "pieces")
    placements_df = place_pieces(
        pieces.select("piece_no", "length"),
        capacity,
        partition_pieces,
        max_repack_rounds,
    )
    return pieces.join(placements_df.drop("length"), "piece_no").drop("piece_no")


def _encode_pieces(
    batch: pa.RecordBatch, vocabulary: Broadcast[str], end_id: int, capacity: int
) -> pa.RecordBatch:
    ids = encoder_for(vocabulary.value).encode(batch["text"], end_id)
    piece_counts = -(-ids.lengths // capacity)
    row_idx = np.repeat(np.arange(len(ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    starts = np.maximum(
        ids.lengths[row_idx] - (piece_counts[row_idx] - piece_idx) * capacity, 0
    )
    pieces = RaggedArray(
        ids.values.astype("<u4"),
        np.append(ids.bounds[row_idx] + starts, ids.bounds[-1]),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
        }
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 30_000,
    max_repack_rounds: int | None = None,
) -> DataFrame:
    """Pack ``pieces``, which must have a unique ``piece_no`` and a ``length`` from 1 to ``capacity``.

    Adds each piece's ``sequence_id`` and its ``offset`` in that sequence. ``partition_no`` identifies
    the piece's final partition, ``sequence_bound`` is a lower bound on that partition's sequence count,
    and ``certified`` is true if the bound is met. Ties in length are broken by ``piece_no``.

    Partitions hold up to roughly ``partition_pieces`` pieces. ``max_repack_rounds``, if set, caps repacking.
    """
    require(
        partition_pieces > 0 and (max_repack_rounds or 0) >= 0, "sizes must be positive"
    )
    scratch = Scratch(pieces.sparkSession)
    histogram = pieces.groupBy("length").count().collect()
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    measure = DualFeasibleFunction.strongest(lengths, counts, capacity)

    def partition_and_pack(
        df: DataFrame, n_pieces: int, hash_keys: str, pack_fn: Callable
    ) -> DataFrame:
        keyed_df = with_columns(
            df,
            group_no=f"pmod(xxhash64({hash_keys}), {max(ceil(n_pieces / partition_pieces), 1)})",
        )
        placed_df = map_groups(
            keyed_df, "group_no", partial(pack_fn, measure=measure), _PLACEMENT_SCHEMA
        )
        return scratch.save(placed_df, "packed")

    packed_df = partition_and_pack(pieces, counts.sum(), "piece_no", _pack_partition)
    certified_dfs = []
    prev_count = None
    for round_no in islice(count(), max_repack_rounds):
        n_sequences, n_uncertified_sequences, n_uncertified_pieces = (
            packed_df.selectExpr(
                "count_if(offset = 0)",
                "count_if(offset = 0 AND NOT certified)",
                "count_if(NOT certified)",
            ).first()
        )
        if n_sequences == prev_count or not n_uncertified_pieces:
            break
        certified_dfs.append(packed_df.filter("certified"))
        uncertified_df = packed_df.filter("NOT certified")
        prev_count = n_uncertified_sequences
        packed_df = partition_and_pack(
            uncertified_df,
            n_uncertified_pieces,
            f"sequence_id, {round_no}",
            _repack_partition,
        )
    return union_by_name([*certified_dfs, packed_df])


def _pack_partition(pieces: pa.Table, measure: DualFeasibleFunction) -> pa.Table:
    return _finalize_partition(_place_best_fit(pieces, measure.capacity), measure)


def _repack_partition(pooled: pa.Table, measure: DualFeasibleFunction) -> pa.Table:
    return _finalize_partition(
        min(pooled, _place_best_fit(pooled, measure.capacity), key=_count_sequences),
        measure,
    )


def _finalize_partition(placed: pa.Table, measure: DualFeasibleFunction) -> pa.Table:
    """Certify a partition. If it exceeds its lower bound, split its full sequences into their own partition."""
    if _count_sequences(placed) == measure.bound(placed["length"].to_numpy()):
        return _certify(placed, measure)
    _, sequence_idx = np.unique(placed["sequence_id"].to_numpy(), return_inverse=True)
    is_full = (
        np.bincount(sequence_idx, placed["length"].to_numpy()) == measure.capacity
    )[sequence_idx]
    parts = [
        part for part in (placed.filter(is_full), placed.filter(~is_full)) if len(part)
    ]
    return pa.concat_tables([_certify(part, measure) for part in parts])


def _place_best_fit(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack with best-fit decreasing. A sequence's id is its first ``piece_no``, which is globally unique."""
    pieces = pieces.select(["piece_no", "length"]).sort_by("piece_no")
    bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    sequence_ids = np.zeros(len(bins), dtype=np.int64)
    sequence_ids[bins[offsets == 0]] = pieces["piece_no"].to_numpy()[offsets == 0]
    placed = pieces.append_column("sequence_id", pa.array(sequence_ids[bins]))
    return placed.append_column("offset", pa.array(offsets))


def _count_sequences(placed: pa.Table) -> int:
    return np.count_nonzero(placed["offset"].to_numpy() == 0)


def _certify(placed: pa.Table, measure: DualFeasibleFunction) -> pa.Table:
    lower_bound = measure.bound(placed["length"].to_numpy())
    return pa.table(
        {name: placed[name] for name in ("piece_no", "length", "sequence_id", "offset")}
        | {
            "partition_no": np.full(len(placed), placed["piece_no"].to_numpy().min()),
            "sequence_bound": np.full(len(placed), lower_bound),
            "certified": np.full(len(placed), _count_sequences(placed) == lower_bound),
        }
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the ``offsets`` of its pieces."""
    grouped_df = aggregate(
        pieces, ["sequence_id"], pieces="array_sort(collect_list(struct(offset, ids)))"
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece))"
    )
    return project(
        grouped_df, "sequence_id", ids=concat_ids_expr, offsets="pieces.offset"
    )
