"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os

import pytest

from labelmill.operators import components, partitioning
from labelmill.session import SHARED_FOLDER_SETTING, build_session
from labelmill.sources.stores import Folder
from tests.helpers import settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="repeat the query tests on ordinary tables",
    )


def pytest_generate_tests(metafunc):
    """Parametrize query tests by dataset, preferring the edge-case ``odd`` dataset when it is available."""
    if "tables" in metafunc.fixturenames:
        datasets = [
            name for name in ("odd", "sf0.01") if os.path.isdir(_table_folder(name))
        ] or ["sf0.01"]
        selected_datasets = (
            datasets if metafunc.config.getoption("--thorough") else datasets[:1]
        )
        metafunc.parametrize(
            "tables",
            [_table_folder(name) for name in selected_datasets],
            ids=selected_datasets,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "labelmill-tests",
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


def _table_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _table_folder("sf0.001")


@pytest.fixture(scope="session")
def clean_tables() -> str:
    return _table_folder("sf0.01")


@pytest.fixture
def empty_tables(tmp_path) -> str:
    return write_tables(tmp_path)


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: no broadcast joins, no partition coalescing, and salted hot keys."""
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 80)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield
