import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests import awkward_data
from tests.support import write_tables

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """The sample tables, about 18,000 invoices."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def small_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Small edge-case tables with nulls, ties, extreme values and constraint violations."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """An empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> Path:
    return request.getfixturevalue(request.param)
