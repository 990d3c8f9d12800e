"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return _data_root()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("tripmill-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    has_dir = session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)
    if not has_dir:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-ckpt-"))
    yield session


@pytest.fixture
def workdir() -> str:
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tripmill-test-")
