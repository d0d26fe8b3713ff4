from __future__ import annotations

from contextlib import contextmanager

import pytest

from duesight.session import build_session
from duesight.sources import store
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST transitions to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, nulls, duplicates and edge-case strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["no hot key", "named hot keys", "more hot keys than are named"])
def hot_keys(request, monkeypatch) -> None:
    """Run a test once for each skew-handling strategy of the sequence operators."""
    if request.param != "no hot key":
        monkeypatch.setattr("duesight.operators.sequences.HOT_KEY_ROWS", 8)
    if request.param == "more hot keys than are named":
        monkeypatch.setattr("duesight.operators.sequences.MAX_NAMED_HOT_KEYS", 1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash(monkeypatch):
    """Inject and expect a job failure once files are written, just before or after the commit."""
    original_touch = store.touch

    @contextmanager
    def simulate_crash(committed: bool):
        def failing_touch(*args) -> None:
            if committed:
                original_touch(*args)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(store, "touch", failing_touch)
            yield

    return simulate_crash
