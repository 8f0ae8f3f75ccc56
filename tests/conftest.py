import os
from pathlib import Path

import pytest

from tagtide.session import session_builder
from tests.odd_rows import write_edge_case_dataset
from tests.support import connect


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tagtide-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with handwritten edge cases added to every table."""
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_root / "sf0.001", dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return connect(odd_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Return the path to a dataset large enough to test estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_db(medium_dir):
    return connect(medium_dir)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
