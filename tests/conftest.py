import os

import pytest

from kithmart import Warehouse, build_session
from kithmart.detail.rules import compute_accepted_layer
from kithmart.operators.lineage import materialize_layer
from kithmart.sources.tables import SourceTables
from tests.worked_example import write_example_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Short jobs run faster without the optimizing JIT compiler, and Hadoop forks a process for each file it writes.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    """Return the landed layer of the worked example."""
    return SourceTables(
        spark, write_example_tables(tmp_path_factory.mktemp("example"))
    ).landed_layer()


@pytest.fixture(scope="session")
def example_detail(example):
    return materialize_layer(compute_accepted_layer(example))
