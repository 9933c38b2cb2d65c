import os

import pytest
from pyspark.sql import SparkSession

from wayfold.plans.settings import BROADCAST_BYTES, override_settings

NO_BROADCASTS = {BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that queries are run on",
    )
    parser.addoption(
        "--no-broadcasts",
        action="store_true",
        help="run everything as if no table were small",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "6g")
        # The tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with a DST gap in March to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            map=NO_BROADCASTS if request.config.getoption("--no-broadcasts") else {}
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses the strategy it would use on large tables."""
    with override_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_shape(request):
    """Run a test twice: once with the broadcast plan and once with the shuffle plan."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
