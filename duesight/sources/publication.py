"""Publish outputs to a stable path, replacing the previous output on each run."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from duesight.errors import DuesightError, InvalidRequestError, MissingTableError
from duesight.sources.files import (
    exists,
    list_folder,
    list_tree,
    move,
    read_text,
    write_text,
)

logger = logging.getLogger(__name__)

# Each published folder has a manifest listing the relative paths that the run wrote.
_MANIFEST = "_manifest"


class OutputPublisher:
    """Publishes the latest complete output as plain files in ``<path>/current``.

    A run stages its output under ``_runs`` and then writes an intent file, which is the commit point.
    A failure before then leaves the published output unchanged. After it, the previous output is moved
    under ``_runs`` for a retention policy to expire, the staged output replaces it, and unmanaged files
    (those no run wrote) are restored. If the swap is interrupted, the next read or write completes it first.

    Supports one writer at a time. Concurrent readers are safe except on object stores, where folder
    renames are not atomic; interrupted renames are still recovered there.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.location = f"{self.path}/current"
        self._intent = f"{self.path}/_intent"

    def current(self) -> str:
        """Complete any pending publish and return ``location``. Raises if nothing has been published."""
        self.recover()
        if not exists(self.spark, f"{self.location}/{_MANIFEST}"):
            raise MissingTableError(f"nothing has been published at {self.path}")
        return self.location

    def replace(
        self, write_fn: Callable[[str], None], partition: str | None = None
    ) -> str:
        """Call ``write_fn`` with a new staging path, publish its output, and return ``location``.

        If ``partition`` is given, such as ``bank=7/month=2026-06-01``, only that subfolder is replaced.
        """
        self.recover()
        is_first_publish = not exists(self.spark, self.location)
        if not is_first_publish and not exists(
            self.spark, f"{self.location}/{_MANIFEST}"
        ):
            raise InvalidRequestError(
                f"{self.location} exists, and is not an earlier output"
            )
        run = f"_runs/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_path = f"{self.path}/{run}/written"
        part = f"/{partition}" if partition else ""
        write_fn(staging_path + part)

        part = "" if is_first_publish else part
        files = list_tree(self.spark, staging_path + part)
        write_text(self.spark, f"{staging_path}{part}/{_MANIFEST}", json.dumps(files))
        write_text(self.spark, f"{self.path}/{run}/clearing", "")
        # Rename the intent file into place so that readers never see a partial write.
        write_text(
            self.spark,
            f"{self.path}/{run}/intent",
            json.dumps({"run": run, "part": part}),
        )
        move(self.spark, f"{self.path}/{run}/intent", self._intent)
        self._swap(run, part)
        logger.info("published %s%s", self.location, part)
        return self.location

    def recover(self) -> None:
        """Complete an interrupted publish, if there is one."""
        if (intent := read_text(self.spark, self._intent)) is not None:
            logger.warning("finishing an open publication at %s: %s", self.path, intent)
            self._swap(**json.loads(intent))

    def superseded(self) -> list[str]:
        """Return the paths of replaced outputs, which readers no longer need."""
        self.recover()
        return list_folder(self.spark, self.path, "_runs/*/replaced*")

    def _swap(self, run: str, part: str) -> None:
        """Swap in the staged output, skipping steps that the file system shows are already complete."""
        run_path = f"{self.path}/{run}"
        target = self.location + part
        self._clear(target, run_path)
        staging_path = f"{run_path}/written{part}"
        self._move_once(staging_path, target)
        for name in list_tree(self.spark, staging_path):
            self._move_once(f"{staging_path}/{name}", f"{target}/{name}")
        for archive_path, name in self._foreign_paths(run_path, part):
            self._move_once(f"{archive_path}/{name}", f"{target}/{name}")
        self._move_once(self._intent, f"{run_path}/published")

    def _clear(self, target: str, run_path: str) -> None:
        """Archive the previous output under ``run_path``, unless the ``cleared`` marker exists."""
        # Check the marker last, so output just published by another process is not mistaken for the old one.
        attempts = len(list_folder(self.spark, run_path, "replaced*"))
        if exists(self.spark, target) and not exists(self.spark, f"{run_path}/cleared"):
            self._move_once(target, f"{run_path}/replaced{attempts or ''}")
        self._move_once(f"{run_path}/clearing", f"{run_path}/cleared")

    def _move_once(self, source: str, target: str) -> None:
        """Move ``source`` idempotently: an earlier attempt or a reader running recovery may have moved it."""
        try:
            move(self.spark, source, target)
        except DuesightError:
            if not exists(self.spark, target):
                raise

    def _foreign_paths(self, run_path: str, part: str) -> list[tuple[str, str]]:
        """Return the unmanaged paths archived from ``part``, listing each folder before its contents."""
        root = PurePosixPath(part or "/")
        archived_entries = [
            (archive_path, name)
            for archive_path in list_folder(self.spark, run_path, "replaced*")
            for name in list_tree(self.spark, archive_path)
        ]
        physical_paths = {
            parent / _MANIFEST: f"{self.location}{parent / _MANIFEST}"
            for parent in root.parents
        }
        physical_paths |= {
            root / name: f"{archive_path}/{name}"
            for archive_path, name in archived_entries
        }
        managed_paths = set()
        for manifest in (path for path in physical_paths if path.name == _MANIFEST):
            manifest_entries = json.loads(
                read_text(self.spark, physical_paths[manifest]) or "[]"
            )
            managed_paths.update(
                [manifest, *manifest.parents],
                (manifest.parent / name for name in manifest_entries),
            )
        return [
            (archive_path, name)
            for archive_path, name in archived_entries
            if root / name not in managed_paths
        ]
