"""Helpers for running an operator's Arrow kernels on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import duesight
from duesight.session import new_work_folder
from duesight.sources.files import resolve_hadoop_path

# Approximate bytes of text per kernel call, chosen so that the kernel's arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_contexts_with_package: WeakSet = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(duesight.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = f"{new_work_folder(spark, package_dir.name)}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, archive_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(archive_path)
    _contexts_with_package.add(sc)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` with ``mapInArrow`` after shipping this package to the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``kernel`` with ``applyInArrow`` after shipping this package. The caller must bound group sizes."""

    def apply(group: pa.Table) -> pa.Table:
        return kernel(group)

    distribute_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to ``df`` in batches containing about ``slice_bytes`` of ``text`` each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in compute_text_slices(batch["text"], slice_bytes):
                yield kernel(batch[row_slice])

    return map_partitions(df, apply, schema)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that slices batches by the size of its first argument, a text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = compute_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    distribute_package(spark)
    return F.arrow_udf(apply, return_type)


def compute_text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split ``texts`` into consecutive slices that exceed ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_bytes``, keeping each key in a single batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        key_starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        target_rows = max(1, target_bytes * len(batch) // batch.nbytes)
        offset = 0
        for boundary in key_starts[
            np.diff(key_starts // target_rows, append=-1) != 0
        ].tolist():
            yield pa.concat_batches([*buffered, batch[offset:boundary]])
            buffered, offset = [], boundary
        buffered.append(batch[offset:])
    if buffered:
        yield pa.concat_batches(buffered)
