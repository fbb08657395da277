"""Shared pytest fixtures: the Spark session, test tables and saved models."""

import os
from pathlib import Path

import pytest

from paysieve.operators import ordering
from paysieve.plans.inputs import load_saved_ensemble, load_saved_network
from paysieve.runtime import create_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "paysieve tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    """Split even small inputs into blocks so tests exercise the same code path as large tables."""
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 50)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, small_tables) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_tables) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), small_tables)


@pytest.fixture(scope="session")
def challenger(spark, small_tables):
    return load_saved_ensemble(spark, small_tables, "challenger")


@pytest.fixture(scope="session")
def classifier(spark, small_tables):
    return load_saved_network(spark, small_tables, "classifier")


@pytest.fixture(scope="session")
def autoencoder(spark, small_tables):
    return load_saved_network(spark, small_tables, "autoencoder")
