"""Shared fixtures for the Spark session and test data."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from duecast.session import build_session
from duecast.storage.files import Location
from tests.odd_books import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 1,500 invoices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset of about 15,000 invoices, large enough to compare models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a dataset of a few hundred invoices covering edge cases and data quality issues."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def location(spark, output_dir):
    return Location(spark, output_dir)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails the job between writing the named table's files and committing them."""

    @contextmanager
    def inject_commit_failure(table_name, after=0):
        original_create_json = Location.create_json
        commit_counter = count()

        def create_json_or_fail(location, document):
            if (
                Path(location.path).parent.parent.name == table_name
                and next(commit_counter) >= after
            ):
                raise SimulatedJobKill("stopped for the test")
            original_create_json(location, document)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Location, "create_json", create_json_or_fail)
            yield

    return inject_commit_failure
