import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chainlake.session import session_builder
from tests.dirty_data import generate_dirty_tables
from tests.support import Dataset, lower_task_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("chainlake-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with a half-hour offset and DST to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Dataset:
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Dataset:
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> Dataset:
    return Dataset.create(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    lower_task_thresholds(monkeypatch)


@pytest.fixture(params=["sample", "dirty"])
def dataset(request) -> Dataset:
    if request.param == "dirty":
        request.getfixturevalue("small_tasks")
    return request.getfixturevalue(request.param)
