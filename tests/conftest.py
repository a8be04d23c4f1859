"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from coursetrail.operators import joins
from coursetrail.session import build_session
from tests.support.campus import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.tasks import require_self_contained_tasks

# Tests run thousands of tiny jobs, so startup cost matters more than peak throughput.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
TEST_SPARK_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session with non-UTC session and JVM time zones to expose any dependence on them.

    Each task gets one retry, so tests can inject task failures and verify recovery.
    """
    settings = {
        **TEST_SPARK_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=America/Chicago {TEST_JVM_OPTIONS}",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def task_code_travels_with_the_job(monkeypatch: pytest.MonkeyPatch) -> None:
    require_self_contained_tasks(monkeypatch)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark SQL settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable size-based broadcast joins, as if every table were too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


def data_set(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return data_set("sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_set("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return data_set("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
