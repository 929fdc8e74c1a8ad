import os
from pathlib import Path

import pytest

from tests.messy_data import generate_messy_tables
from tests.support import write_data_folder
from tillroll.session import build_session
from tillroll.sources import files
from tillroll.sources.warehouse import Warehouse

# Disable the JVM's expensive C2 compiler, which does not pay off for thousands of tiny jobs.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset exposes dates that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def data_folder(tmp_path_factory):
    """Return a factory that writes rows to a new data folder. Omitted tables are empty."""
    return lambda **tables: write_data_folder(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopped_before_release(monkeypatch):
    """Return a runner that fails a job after its files are written but before they are committed."""

    def fail_commit(*_):
        raise OSError("stopped for the test")

    def run(job) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped for the test"
        ):
            patch.setattr(files, "create_text", fail_commit)
            job()

    return run
