"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("cliniflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_ROOT / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
