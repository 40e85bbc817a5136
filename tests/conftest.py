"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from pricecrate.session import build_session
from tests.support import awkward
from tests.support.model import ReferenceDataset
from tests.support.tables import write_dataset


def load_test_data(name: str) -> ReferenceDataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward",
        help="data sets to compare all jobs on: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("data_sets").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample():
    """Load the provided dataset at scale factor 0.01, which is large enough for training."""
    return load_test_data("sf0.01")


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Provide each dataset selected with ``--data-sets``."""
    if request.param in ("awkward", "empty"):
        tables = awkward.tables() if request.param == "awkward" else {}
        return write_dataset(tmp_path_factory.mktemp(request.param), **tables)
    return load_test_data(request.param)
