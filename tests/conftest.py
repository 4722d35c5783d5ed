import os
from pathlib import Path

import pytest

from tests.support.dataset import Dataset
from tests.support.messy import generate_messy_tables
from tillbook.session import get_session

MESSY_DATASET = "messy"


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help=f"'{MESSY_DATASET}' or a folder under TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        defaults = (
            [MESSY_DATASET, "sf0.01"]
            if metafunc.definition.get_closest_marker("also_on_sample")
            else [MESSY_DATASET]
        )
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("dataset") or defaults, indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone far from UTC and Brazil, as results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return Dataset.write(
        tmp_path_factory.mktemp(MESSY_DATASET), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def sample():
    """Return a function that opens a sample dataset by folder name."""
    datasets = {}
    return lambda name: datasets.setdefault(
        name, Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)
    )


@pytest.fixture
def dataset(request, messy, sample):
    return messy if request.param == MESSY_DATASET else sample(request.param)
