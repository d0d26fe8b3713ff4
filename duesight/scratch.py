"""Intermediate tables that survive executor loss and are deleted when no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from duesight.session import new_work_folder
from duesight.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_owner: ContextVar[Scratch | None] = ContextVar("scratch_owner", default=None)


class Scratch:
    """Manages the intermediate tables of one operator call in the cluster's shared directory.

    An operator's result still reads its final table. To clean that up too, call the operators and write
    their results inside ``with Scratch(spark):``, which on exit deletes every table saved in the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}
        self._inner: list[Scratch] = []
        if owner := _owner.get():
            owner._inner.append(self)

    def __enter__(self) -> Scratch:
        self._outside = _owner.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _owner.reset(self._outside)
        for scratch in (*self._inner, self):
            scratch.release(*scratch._paths)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Shuffle files are removed right after the write.

        This gives Spark the accurate size statistics that iterative jobs need. A checkpoint inherits its
        plan's estimate, which joins multiply on each iteration until the arithmetic alone stalls the planner.
        """
        path = new_work_folder(self._spark, name)
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def conclude(
        self, df: DataFrame, name: str, keep: DataFrame | None = None
    ) -> DataFrame:
        """Save ``df`` and delete all previously saved tables except ``keep``."""
        stale_tables = [table for table in self._paths if table is not keep]
        table = self.save(df, name)
        self.release(*stale_tables)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``. They must not be read afterwards."""
        for table in tables:
            fs, path = resolve_hadoop_path(self._spark, self._paths.pop(table))
            fs.delete(path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, restoring the setting when the last thread exits."""
    with _lock:
        previous_values = _saved_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())
