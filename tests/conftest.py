import os
from pathlib import Path

import pytest

from helprank.plans.datasets import Datasets
from helprank.plans.releases import deploy_model
from helprank.session import create_session
from helprank.sources.warehouse import Warehouse
from tests.made_up import make_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("helprank tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to sample tables with about 2,000 training pairs."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to sample tables with about 27,000 training pairs, enough to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small) -> str:
    """Path to edge-case tables with nulls, duplicates, extreme values and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_rows(), models_from=small
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small) -> str:
    """Path to tables that are all empty except for the saved models."""
    return write_tables(tmp_path_factory.mktemp("empty"), {}, models_from=small)


@pytest.fixture(scope="session")
def model(spark, small):
    return Datasets(spark, small).model()


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def release_of(spark, warehouse):
    """Return a function that publishes a source directory's current model to the warehouse at `root`."""
    return lambda source_dir: deploy_model(Datasets(spark, source_dir), warehouse)


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, root)
