"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from reviewmart.operators import joins
from reviewmart.session import start_session
from reviewmart.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session in a DST time zone far from UTC, since no result may depend on the session time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny stages, which need a large code cache but little memory each.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = start_session("reviewmart-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return a data directory with about ten thousand reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Create a small data directory with many ties, duplicates, missing values and extreme values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits_broadcast(spark, monkeypatch):
    """Disable automatic broadcast joins so that small inputs use salted shuffle joins, as large inputs do."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects a one-time failure just before or after a ``TableStore`` method runs."""

    def inject_failure(
        method: str, after: bool = False, table: str | None = None
    ) -> None:
        original = getattr(TableStore, method)

        def fail_once(store, *args, **kwargs):
            if table is not None and args[0] != table:
                return original(store, *args, **kwargs)
            monkeypatch.setattr(TableStore, method, original)
            if after:
                original(store, *args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(TableStore, method, fail_once)

    return inject_failure
