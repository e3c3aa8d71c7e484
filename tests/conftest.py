"""Shared fixtures: one local Spark session and the test-data folders.

Test data comes from the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01 and sf0.1, and optionally a small ``odd``
copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from covermart.session import RECOMMENDED_CONF


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = Path(root) / name
    if not path.is_dir():
        pytest.skip(f"{path} is missing")
    return str(path)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("covermart-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="covermart-test-"))
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path) -> str:
    """A fresh folder for files a test writes."""
    return str(tmp_path)
