"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import create_local_session
from spokehouse.sources import listing
from tests import awkward_dataset

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a large, fractional-hour UTC offset to expose time zone dependence."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # On data this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(
        cores=os.cpu_count(), memory="6g", settings=spark_conf
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with boundary values, nulls, duplicates and malformed documents."""
    return awkward_dataset.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["in tasks", "by Spark"])
def either_listing(request, monkeypatch) -> None:
    """Run a test with in-task file listing, then with the fallback for Hadoop-only file systems."""
    if request.param == "by Spark":
        monkeypatch.setattr(listing, "opens_in_tasks", lambda path: False)
