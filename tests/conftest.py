"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from adloom.session import build_session
from tests.awkward_tables import EdgeCaseTables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession. The session and JVM use zones with DST to expose time zone dependencies."""
    repo_root = str(Path(__file__).resolve().parents[1])
    session = build_session(
        "adloom-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": repo_root,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized warehouse sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory) -> str:
    """Return a warehouse data directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return sample_dir
    tables = EdgeCaseTables(seed=1).all() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)
