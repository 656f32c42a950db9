import os
from pathlib import Path

import pytest

from arealis.session import get_session
from tests.support.datasets import Dataset, write_dirty_copy
from tests.support.jts import Jts
from tests.support.scale import as_if_large

DIRTY_DATASET = "rough"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DIRTY_DATASET,
        help=f"comma-separated folders under TEST_DATA_DIR to run the jobs on; '{DIRTY_DATASET}' is a damaged copy of sf0.01",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="make the jobs take the paths meant for large tables",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def scale_settings(request):
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield (
            as_if_large(monkeypatch) if request.config.getoption("as_if_large") else {}
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, scale_settings):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short stages, for which the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", spark_conf | scale_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def data(request, spark, jts, data_root, tmp_path_factory):
    """Return the input dataset, parametrised over the directories given by ``--tables``."""
    if request.param == DIRTY_DATASET:
        return Dataset(
            spark,
            jts,
            write_dirty_copy(
                data_root / "sf0.01", tmp_path_factory.mktemp(DIRTY_DATASET)
            ),
        )
    return Dataset(spark, jts, data_root / request.param)


@pytest.fixture(scope="session")
def small(spark, jts, data_root):
    """Return the input dataset with the smallest scale factor."""
    return Dataset(spark, jts, data_root / "sf0.001")
