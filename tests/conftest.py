import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leadsieve.runtime import build_session
from tests.spoiled_data import write_corrupted_copy
from tests.support import LARGE_DATA_CONF, session_options


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short for the C2 JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the dataset with 500 leads."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the dataset with 5,000 leads, enough for models to learn the signal."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def spoiled_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the small dataset with many nulls, skewed keys and edge-case strings."""
    return write_corrupted_copy(Path(small_dir), tmp_path_factory.mktemp("spoiled"))


@pytest.fixture(params=["as_small", "as_if_large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the small-table and the large-table query plans."""
    with session_options(
        spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}
    ):
        yield
