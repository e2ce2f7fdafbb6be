import os
from pathlib import Path

import pytest

from tests.support import ParquetSource
from tidemark.session import build_session
from tidemark.streaming.job import Job


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Much of the generated code runs only once, so the optimising JIT isn't worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Each of the many tiny state stores would otherwise preallocate megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # A half-hour offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tidemark tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def job(spark, tmp_path) -> Job:
    state_partition_settings = {"spark.sql.shuffle.partitions": "2"}
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    return Job(spark, output, checkpoint, settings=state_partition_settings)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that stubs the named source with a Parquet directory."""
    return lambda name: ParquetSource(spark, tmp_path / name, name)
