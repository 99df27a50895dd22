"""Shared pytest fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from chargetide.operators.skew import MAX_GROUP_ROWS_CONF
from chargetide.session import session_builder
from chargetide.sources.storage import Folder
from tests.awkward_inputs import write_edge_case_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="also try all jobs on odd inputs"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with a half-hour offset and DST; results must not depend on it."""
    session = (
        session_builder("chargetide tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path of the small sample dataset, which has only a few networks."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of the medium sample dataset, which has about 30 networks and every kind of dirty row."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path of a small edge-case dataset with many nulls, ties, duplicates and extreme ids."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def crowded(spark):
    """Lower the skew threshold so that any group of more than two rows is too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_CONF, "2")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_CONF)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of each Parquet write, keyed by table path."""
    plans, original_write = {}, Folder.write_parquet

    def capture_plan_and_write(folder, df, name, *args, **kwargs):
        plans[folder.path(name)] = plan_of(df)
        return original_write(folder, df, name, *args, **kwargs)

    monkeypatch.setattr(Folder, "write_parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def range_bytes(spark):
    """Yield a function that sets the maximum input partition size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
