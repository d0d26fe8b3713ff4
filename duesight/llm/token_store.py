"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while large blocks must be decompressed to read a single
document. A dictionary trained on the corpus's id arrays gives both small frames and single-read access.

Directory layout:

``dictionary``
    The zstandard dictionary.
``shards/<number>-<attempt>.bin``
    A header (magic, bytes per id, SHA-256 of the dictionary), then one checksummed frame of
    little-endian ids per document. Shards and frames are in ascending ``doc_id`` order.
``index/``
    A Parquet table with each document's ``doc_id``, ``start`` (its global token offset),
    ``n_tokens``, ``shard``, byte ``offset`` and ``size``.

The index is written last and lists the committed shards, so orphan files from failed tasks are never
read. A store without an index is incomplete.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from duesight.errors import DataCheckError
from duesight.llm.arrays import RaggedArray, lengths_to_bounds, run_starts
from duesight.llm.frames import DOCUMENT_KEY, ColumnPassthrough, require
from duesight.llm.runtime import map_partitions, map_texts, compute_text_slices
from duesight.llm.tokenization import ENCODE_BYTES, encoder_for, share_vocabulary
from duesight.operators.relational import aggregate, with_columns, project
from duesight.scratch import Scratch

MAGIC = b"DUETOK01"
HEADER = struct.Struct("<8sB32s")

SAMPLE_CHARS = 4096

_COMPRESSION_LEVEL = 3
_READ_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A token store in the directory ``path``, which must be accessible to PyArrow on every executor."""

    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: str,
        end_id: int,
        dictionary_bytes: int = 110 << 10,
        sample_documents: int = 2000,
    ) -> None:
        """Tokenize each document with the ``vocabulary`` file, append ``end_id`` and write one frame.

        The dictionary is trained on the first ``SAMPLE_CHARS`` characters of at most
        ``sample_documents`` documents. The output directory must not already exist.

        A null or empty text is stored as just ``end_id``. Rows are not deduplicated.
        Null ids sort last, and texts with the same id are ordered by their ``xxhash64``.
        Other columns are ignored.
        """
        spark = documents.sparkSession
        fs, root = _resolve_filesystem(self.path)
        require(
            fs.get_file_info(root).type == FileType.NotFound,
            f"{self.path} already exists",
        )
        rows = project(
            ColumnPassthrough(documents, "doc_id", "text").rows,
            doc_id="cast(doc_id AS bigint)",
            text="coalesce(text, '')",
            **DOCUMENT_KEY,
        )
        serializer = _TokenSerializer(share_vocabulary(spark, vocabulary), end_id)
        dictionary = _train_dictionary(
            _sample_texts(rows, serializer, sample_documents), dictionary_bytes
        )
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/dictionary") as stream:
            stream.write(dictionary)

        # Include the source partition id so that a heavily duplicated row can span range partitions.
        partitioned = with_columns(
            rows, origin="spark_partition_id()"
        ).repartitionByRange(*DOCUMENT_KEY, "origin")
        frames = map_partitions(
            partitioned.sortWithinPartitions(*DOCUMENT_KEY).select("doc_id", "text"),
            lambda batches: self._write_shard(batches, serializer),
            "doc_id long, start long, n_tokens long, shard string, offset long, size long",
        )
        scratch = Scratch(spark)
        frames = scratch.save(frames, "frames")
        _with_global_starts(frames).write.parquet(f"{self.path}/index")
        scratch.release(frames)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the offset index, which has one row per document."""
        return spark.read.parquet(f"{self.path}/index")

    def read(self, spark: SparkSession, where: str = "true") -> DataFrame:
        """Read the documents whose index rows match ``where``, fetching only their frames.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit
        integers). A corrupt frame or a dictionary mismatch fails the job.
        """
        return map_partitions(
            self.index(spark).filter(where),
            self._read_frames,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _dictionary(self) -> bytes:
        fs, root = _resolve_filesystem(self.path)
        with fs.open_input_stream(f"{root}/dictionary") as stream:
            return stream.read()

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch], serializer: _TokenSerializer
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[part]
            for batch in batches
            for part in compute_text_slices(batch["text"], ENCODE_BYTES)
        )
        if (first_batch := next(sub_batches, None)) is None:
            return
        dictionary = self._dictionary()
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, root = _resolve_filesystem(self.path)
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        token_offset, byte_offset = 0, HEADER.size
        with fs.open_output_stream(f"{root}/shards/{shard}") as stream:
            stream.write(
                HEADER.pack(MAGIC, serializer.id_bytes, sha256(dictionary).digest())
            )
            for batch in chain([first_batch], sub_batches):
                ids = serializer.id_arrays(batch["text"])
                frames = [compressor.compress(row.tobytes()) for row in ids]
                offsets = byte_offset + lengths_to_bounds(
                    [len(frame) for frame in frames]
                )
                stream.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_offset + ids.bounds[:-1],
                        "n_tokens": ids.lengths,
                        "shard": pa.repeat(shard, len(batch)),
                        "offset": offsets[:-1],
                        "size": np.diff(offsets),
                    }
                )
                token_offset, byte_offset = token_offset + ids.bounds[-1], offsets[-1]

    def _read_frames(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(self.path)
        dictionary = self._dictionary()
        expected = MAGIC, sha256(dictionary).digest()
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_group_adjacent_frames, batches)):
            shard, bounds = entries["shard"][0].as_py(), lengths_to_bounds(
                entries["size"].to_numpy()
            )
            with fs.open_input_file(f"{root}/shards/{shard}") as stream:
                magic, id_bytes, digest = HEADER.unpack(stream.read(HEADER.size))
                data = stream.read_at(bounds[-1], entries["offset"][0].as_py())
            if (magic, digest) != expected:
                raise DataCheckError(
                    f"shard {shard} was not written with this store's dictionary"
                )
            rows = [
                np.frombuffer(decompressor.decompress(frame), f"<u{id_bytes}").astype(
                    "<u4"
                )
                for frame in RaggedArray(np.frombuffer(data, np.uint8), bounds)
            ]
            ids = RaggedArray.of_arrays(rows)
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )


@dataclass(frozen=True)
class _TokenSerializer:
    """Encodes texts as little-endian id arrays: uint16 if every id fits, otherwise uint32."""

    vocabulary: Broadcast[str]
    end_id: int

    @property
    def id_bytes(self) -> int:
        max_id = max(encoder_for(self.vocabulary.value).highest_id, self.end_id)
        return 2 if max_id < 1 << 16 else 4

    def id_arrays(self, texts: pa.Array) -> RaggedArray:
        ids = encoder_for(self.vocabulary.value).encode(texts, self.end_id)
        return RaggedArray(ids.values.astype(f"<u{self.id_bytes}"), ids.bounds)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _sample_texts(
    df: DataFrame, serializer: _TokenSerializer, limit: int
) -> list[bytes]:
    """Sample up to ``limit`` distinct texts by hash and return the serialized ids of their prefixes."""
    stride = max(df.count() // limit, 1)
    sampled = df.filter(f"pmod(text_hash, {stride}) = 0")
    prefixes = project(
        sampled, "text_hash", text=f"left(text, {SAMPLE_CHARS})"
    ).distinct()
    serialized = map_texts(
        prefixes.orderBy("text_hash").limit(limit),
        lambda batch: pa.record_batch(
            {"ids": serializer.id_arrays(batch["text"]).to_binary()}
        ),
        "ids binary",
        ENCODE_BYTES,
    )
    return [bytes(row.ids) for row in serialized.collect()]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"".join(samples)[:size]


def _with_global_starts(frames: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative token offset to a global one."""
    shard_totals = aggregate(frames, ["shard"], tokens="sum(n_tokens)")
    shard_offsets = project(
        shard_totals, "shard", earlier="sum(tokens) OVER (ORDER BY shard) - tokens"
    )
    index = with_columns(frames.join(shard_offsets, "shard"), start="start + earlier")
    return index.select(*frames.columns).sortWithinPartitions("start")


def _group_adjacent_frames(entries: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Group index rows into contiguous ranges that can each be fetched in one bounded-size read."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    shard_ids = entries["shard"].dictionary_encode().indices.to_numpy()
    is_group_start = run_starts(shard_ids, entries["start"].to_numpy() // _READ_TOKENS)
    is_group_start[1:] |= offsets[1:] != (offsets + sizes)[:-1]
    starts = np.flatnonzero(is_group_start).tolist()
    return [
        entries[start:end] for start, end in zip(starts, [*starts[1:], len(entries)])
    ]
