"""Tests that publishing loses no data and preserves unmanaged files when interrupted at any step."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest

from duesight.cli import main
from duesight.plans.monthly import MonthlyReport
from duesight.sources import publication
from duesight.sources.publication import OutputPublisher
from tests.rows import (
    make_voice_call,
    june_datetime,
    make_loan,
    sources,
    make_upload,
    values,
)

JUNE_PARTITION = "bank=7/month=6"
# User files stored alongside the output. Some names resemble part files or partition directories.
UNMANAGED_FILES = [
    "part-time staff.csv",
    "owner=ops.txt",
    "drafts/a.txt",
    "bank=7/notes.txt",
    f"{JUNE_PARTITION}/part-1.bak",
]


def make_file_writer(*names: str) -> Callable[[str], None]:
    def write(output_dir: str) -> None:
        for name in names:
            (path := Path(output_dir, name)).parent.mkdir(parents=True, exist_ok=True)
            path.write_text(path.name)

    return write


def list_visible_files(directory: str) -> set[str]:
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)) for path in root.rglob("[!._]*") if path.is_file()
    }


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that interrupts a job after N renames and reports whether it was interrupted."""
    move = publication.move

    def run(job: Callable[[], object], renames: int) -> bool:
        rename_counter = count(1)

        def move_and_interrupt(*args) -> None:
            move(*args)
            if next(rename_counter) == renames:
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(publication, "move", move_and_interrupt)
            try:
                job()
            except InterruptedError:
                return True
        return False

    return run


def create_published_output(spark, output_dir: Path) -> OutputPublisher:
    publisher = OutputPublisher(spark, str(output_dir))
    make_file_writer(*UNMANAGED_FILES)(
        publisher.replace(
            make_file_writer("bank=7/month=5/part-may", f"{JUNE_PARTITION}/part-old")
        )
    )
    return publisher


@pytest.mark.parametrize("next_call", ["read", "stopped read", "write"])
@pytest.mark.parametrize("partition", [None, JUNE_PARTITION])
def test_interruption_after_any_rename_loses_no_data(
    spark, tmp_path, stopped, partition, next_call
):
    write = (
        make_file_writer("part-new")
        if partition
        else make_file_writer("bank=7/month=5/part-may", f"{JUNE_PARTITION}/part-new")
    )
    expected = {
        "bank=7/month=5/part-may",
        f"{JUNE_PARTITION}/part-new",
        *UNMANAGED_FILES,
    }
    for renames in count(1):
        publisher = create_published_output(spark, tmp_path / str(renames))
        if not stopped(lambda: publisher.replace(write, partition), renames):
            break
        restarted = OutputPublisher(spark, publisher.path)
        if next_call == "write":
            expected.add("bank=8/month=5/part-other")
            restarted.replace(make_file_writer("part-other"), "bank=8/month=5")
        else:
            while stopped(restarted.current, 1 if next_call == "stopped read" else 0):
                continue
        assert list_visible_files(publisher.location) == expected
        (superseded_dir,) = restarted.superseded()
        assert {Path(name).name for name in list_visible_files(superseded_dir)} <= {
            "part-old",
            "part-may",
        }
    assert renames > 5


@pytest.mark.parametrize("partition", [None, JUNE_PARTITION])
def test_recovers_from_interrupted_non_atomic_rename(
    spark, tmp_path, monkeypatch, partition
):
    prefix = "" if partition else f"{JUNE_PARTITION}/"
    write = make_file_writer(f"{prefix}part-a", f"{prefix}part-b")
    expected = {
        f"{JUNE_PARTITION}/part-a",
        f"{JUNE_PARTITION}/part-b",
        *UNMANAGED_FILES,
        *["bank=7/month=5/part-may"] * bool(partition),
    }
    move = publication.move

    def copy_then_delete(spark, source: str, target: str) -> None:
        if not Path(source).is_dir():
            return move(spark, source, target)
        for file in sorted(
            path for path in Path(source).rglob("[!.]*") if path.is_file()
        ):
            (target_file := Path(target, file.relative_to(source))).parent.mkdir(
                parents=True, exist_ok=True
            )
            shutil.copy(file, target_file)
            if next(copy_counter) == max_copies:
                raise InterruptedError
            file.unlink()
        shutil.rmtree(source)

    for max_copies in range(1, 6 if partition else 12):
        publisher, copy_counter = create_published_output(
            spark, tmp_path / str(max_copies)
        ), count(1)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(publication, "move", copy_then_delete)
            publisher.replace(write, partition)
        assert list_visible_files(publisher.current()) == expected


def test_reader_can_complete_swap_of_concurrent_writer(spark, tmp_path, monkeypatch):
    move = publication.move
    for renames in range(1, 7):
        publisher, rename_counter = create_published_output(
            spark, tmp_path / str(renames)
        ), count(1)

        def move_and_read(*args) -> None:
            move(*args)
            if next(rename_counter) == renames:
                OutputPublisher(spark, publisher.path).current()

        with monkeypatch.context() as patch:
            patch.setattr(publication, "move", move_and_read)
            publisher.replace(make_file_writer("part-new"), JUNE_PARTITION)
        assert list_visible_files(publisher.location) == {
            "bank=7/month=5/part-may",
            f"{JUNE_PARTITION}/part-new",
            *UNMANAGED_FILES,
        }


def test_backfill_overwrites_refreshed_partitions(spark, tmp_path):
    publisher = create_published_output(spark, tmp_path)
    for name in ("part-second", "part-third"):
        publisher.replace(make_file_writer(name), JUNE_PARTITION)
    publisher.replace(make_file_writer("part-extra"), "bank=9/month=1")
    publisher.replace(make_file_writer("bank=8/month=5/part-all"))
    assert list_visible_files(publisher.location) == {
        "bank=8/month=5/part-all",
        *UNMANAGED_FILES,
    }
    assert not Path(publisher.location, "bank=9").exists()


def test_interrupted_refresh_does_not_drop_or_duplicate_months(
    spark, tmp_path, stopped
):
    may = june_datetime(5).replace(month=5)

    def make_monthly_report(attempts: int) -> MonthlyReport:
        calls = [
            make_voice_call(1, 1, calltried=attempts),
            make_voice_call(1, 2, calltried=attempts, createddate=may),
        ]
        uploads = [make_upload("A1"), make_upload("A1", inserted_date=may)]
        tables = sources(
            spark, rawfile=uploads, loanmst=[make_loan(1, "A1")], voicebot_history=calls
        )
        return MonthlyReport(tables, str(tmp_path))

    make_monthly_report(1).backfill()
    assert stopped(
        lambda: make_monthly_report(2).refresh(53, june_datetime(1)), renames=2
    )
    assert values(make_monthly_report(0).read(), "total_calls") == [1, 2]
    assert stopped(lambda: make_monthly_report(3).refresh(53, may), renames=2)
    assert main(["recover", "--output", str(tmp_path)]) == 0
    assert values(
        spark.read.parquet(make_monthly_report(0).location), "total_calls"
    ) == [2, 3]
