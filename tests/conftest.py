from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import loadbay
from tests import odd_tables
from tests.helpers import make_derby_url

# Tests run many short jobs, for which the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-Duser.timezone=UTC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session that allows two attempts per task, so that tests can trigger real retries."""
    base_dir = tmp_path_factory.getbasetemp() / "spark"
    base_dir.mkdir(exist_ok=True)
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={base_dir} {JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name, make_rows in odd_tables.ROWS.items():
        odd_tables.write_table(folder, name, make_rows())
    return str(folder)


@pytest.fixture
def folders(spark, tmp_path) -> loadbay.Database:
    return loadbay.connect(spark, str(tmp_path / "depot"))


@pytest.fixture
def derby(spark) -> loadbay.Database:
    return loadbay.connect(spark, make_derby_url())


@pytest.fixture(params=["folders", "derby"])
def database(request) -> loadbay.Database:
    """Run the test against each database backend, since loads must behave the same on all of them."""
    return request.getfixturevalue(request.param)
