import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightrate.plans.limits import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from nightrate.session import build_session
from tests import made_up
from tests.helpers import session_settings


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the provided dataset with 700 listings."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the provided dataset with 7,000 listings."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a synthetic dataset with nulls, malformed values, ties and duplicates."""
    return made_up.write_folder(
        tmp_path_factory.mktemp("dirty"), **made_up.dirty_tables()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a synthetic dataset with constant listing attributes and several all-null columns."""
    return made_up.write_folder(
        tmp_path_factory.mktemp("uniform"), **made_up.uniform_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset with a model and saved selections, where all other tables are empty."""
    return made_up.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that every operator takes its large-input code path."""
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: "10", BROADCAST_BYTES_SETTING: "0"}
    ):
        yield


@pytest.fixture(params=["small input", "large input"])
def either_method(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with `tight_limits`."""
    if request.param == "large input":
        request.getfixturevalue("tight_limits")
