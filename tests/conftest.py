import os
from pathlib import Path

import pytest

from flightspark.session import build_session
from flightspark.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone. This zone has a DST transition within the sample data.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data() -> str:
    """Return the path of the sample dataset used to verify results."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of a smaller sample dataset, for tests that run a job several times."""
    return _get_sample_folder("sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
