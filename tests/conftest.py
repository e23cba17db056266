import os

import pytest

from roaslake.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC and Berlin to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)
