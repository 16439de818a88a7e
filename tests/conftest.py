import os
from pathlib import Path

import pytest

from tests.awkward_database import generate_edge_case_tables
from tests.tables import write_tables
from yearloom.session import get_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # These two settings avoid the overhead of rendering the plan and recompiling generated code for each small query.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated sample tables covering a few hundred runs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables covering the edge cases that the schemas allow."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of tables that contain no runs."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
