"""Shared fixtures: one local Spark session and the table folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="kestrel-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("kestrel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="kestrel-case-")


def folder_path(data_root: str, folder: str) -> str:
    """The table folder ``folder`` under the data root; the test is skipped when it is absent."""
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path
