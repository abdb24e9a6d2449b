"""Shared Spark session and market dataset fixtures."""

import pytest

from tests import markets
from tests.support import configured, data_folder
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the path to the sample dataset at a small scale factor."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Return the path to the sample dataset at a scale factor large enough to evaluate models and sketches."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return markets.write(
        tmp_path_factory.mktemp("awkward"), **markets.edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return markets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def market(request) -> str:
    return request.getfixturevalue(f"{request.param}_market")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "database")


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution at scale."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, spark_conf):
        yield
