"""Shared fixtures for the Spark session and input datasets."""

import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest

from kerf import build_session
from kerf.sources.table import Table
from tests.odd_sites import write_inputs_with_edge_cases
from tests.support import configured, write_inputs

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            # Tests run many plans on few rows, so startup time matters more than throughput.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving, which must never affect wall-clock event times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(data_dir, tmp_path_factory) -> str:
    """The smallest sample fleet, plus sites with edge-case rows."""
    return write_inputs_with_edge_cases(
        data_dir / "sf0.001", tmp_path_factory.mktemp("fleet")
    )


@pytest.fixture(scope="session")
def larger_fleet(data_dir, tmp_path_factory) -> str:
    """A fleet with enough history for model training, plus the edge-case sites."""
    return write_inputs_with_edge_cases(
        data_dir / "sf0.01", tmp_path_factory.mktemp("larger_fleet")
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty_fleet"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects a failure just before a job writes the given table."""

    @contextmanager
    def simulate_crash(before_writing: Table):
        original_writer = Table._writer

        def get_writer_or_fail(table, df):
            if table.path == before_writing.path:
                raise ConnectionError("made-up failure")
            return original_writer(table, df)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(Table, "_writer", get_writer_or_fail)
            yield

    return simulate_crash
