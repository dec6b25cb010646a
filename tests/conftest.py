import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_data
from tests.building import write_data
from tickloom.session import get_spark_session

# This zone has a DST transition within the data's date range; results must not depend on it.
SESSION_TIME_ZONE = "America/New_York"
# On tables this small, the JVM's optimizing compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_spark_session(
        {
            # Allow one retry per task, since a cluster would retry failed tasks.
            "spark.master": "local[*,2]",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            # Fail on codegen compile errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": SESSION_TIME_ZONE,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def restored_zone() -> Iterator[None]:
    """Restore the shared session's time zone after each test, since CLI commands set it to UTC."""
    yield
    if session := SparkSession.getActiveSession():
        session.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
