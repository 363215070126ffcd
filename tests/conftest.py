import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jobtrail.operators.ordered import SLICE_ROWS_SETTING
from tests.building import write_tables
from tests.messy_records import generate_messy_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("jobtrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure):
    """Use a slice size so small that most rows lie on a slice boundary."""
    configure({SLICE_ROWS_SETTING: 3})


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
