"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests.support import LARGE_DATA_CONF, sample_folder, settings
from wanderlake.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # All timestamps are naive UTC; a half-hour offset exposes accidental zone conversions.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return sample_folder(request.param)


@pytest.fixture
def many_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
