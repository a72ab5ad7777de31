"""Shared fixtures: the Spark session and the input datasets for job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.operators.skew import MIN_ROWS_SETTING
from playmart.session import build_session, session_settings
from playmart.warehouse.store import Warehouse
from tests.support import awkward
from tests.support.rows import write_data_folder

# Force large-scale code paths on small inputs: disable broadcast joins and treat frequent keys as skewed.
# The time zone has a fractional-hour offset and observes DST, which exposes any dependence on it.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_ROWS_SETTING: "1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_cluster(spark):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_cluster(request, spark):
    """Run a test with both the default and the large-cluster settings."""
    with session_settings(
        spark, LARGE_CLUSTER_CONF if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    """Provide the small dataset with default settings, then the edge-case dataset with large-cluster settings."""
    if request.param == "awkward":
        request.getfixturevalue("large_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
