"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from stallwise import build_session
from stallwise.sources.tables import BatchTable
from tests.messy import write_messy_tables
from tests.support import LARGE_DATA_SETTINGS, SPECS, add_rows, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # The test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes unintended conversions of local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root folder of the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SPECS, ()))


@pytest.fixture
def like_large_data(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three datasets; the messy one also enables `like_large_data`."""
    if request.param == "messy":
        request.getfixturevalue("like_large_data")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def crash_before_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[[str, int], None]:
    """Return a helper that injects one failure before a given batch is written to a given table."""
    original_write = BatchTable.write

    def inject_failure(path_substring: str, failing_batch_no: int) -> None:
        def failing_write(table, rows, batch_no=None, **options):
            number = (
                max(table.batches(), default=-1) + 1 if batch_no is None else batch_no
            )
            if path_substring in table.path and number == failing_batch_no:
                monkeypatch.setattr(BatchTable, "write", original_write)
                raise RuntimeError("simulated crash")
            return original_write(table, rows, batch_no, **options)

        monkeypatch.setattr(BatchTable, "write", failing_write)

    return inject_failure
