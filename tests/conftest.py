"""Shared pytest fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.hostile import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_CONF, get_data_dir, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripmill-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "10000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test twice: with the default config, then with broadcasts off and hot keys split."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def large(spark) -> Iterator[None]:
    """Simulate large inputs by disabling broadcasts and splitting every hot key."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["sample", "hostile", "hostile-large", "empty"])
def any_data(request, spark, hostile_dir, empty_dir) -> Iterator[str]:
    """Parametrize a test over the data directories, varying ANSI mode and session time zone."""
    dst_conf = {"spark.sql.session.timeZone": "America/New_York"}
    data_dir, conf = {
        "sample": (get_data_dir("sf0.01"), {}),
        "hostile": (hostile_dir, {"spark.sql.ansi.enabled": "false"}),
        "hostile-large": (hostile_dir, LARGE_INPUT_CONF | dst_conf),
        "empty": (empty_dir, {}),
    }[request.param]
    with settings(spark, conf):
        yield data_dir
