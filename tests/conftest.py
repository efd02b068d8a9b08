"""Shared pytest fixtures for the Spark session and test data directories."""

import itertools
import os
import uuid
from pathlib import Path

import pytest

from reelmill import filesystem
from reelmill.session import build_session
from reelmill.sinks.destination import Destination
from tests import awkward_rows
from tests.support import CLUSTER_SETTINGS, force_join_salting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def destination(spark, tmp_path) -> Destination:
    return Destination(spark, str(tmp_path / "tables"))


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(session_settings, monkeypatch):
    """Simulate cluster-scale plans: disable auto-broadcast and partition coalescing, and force join salting."""
    session_settings(CLUSTER_SETTINGS)
    force_join_salting(monkeypatch)


@pytest.fixture
def database(spark) -> Destination:
    """Return a destination backed by an empty in-memory Derby database in the Spark JVM."""
    return Destination(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"numPartitions": "2"},
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Fail the n-th write to a file-based table once, after its files are written but before the commit."""
    create_marker = filesystem.create_empty_file

    def inject_failure(table: str, write_no: int = 1) -> None:
        write_counter = itertools.count(1)

        def create_marker_or_fail(spark, path: str) -> None:
            if f"/{table}/_published/" in path and next(write_counter) == write_no:
                raise InterruptedError("stopped by the test")
            create_marker(spark, path)

        monkeypatch.setattr(filesystem, "create_empty_file", create_marker_or_fail)

    return inject_failure
