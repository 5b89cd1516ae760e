"""Shared fixtures: one local Spark session with its own output and checkpoint folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelscan.session import builder


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        builder("local[4]", "reelscan-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.reelscan.output.dir", os.path.join(scratch, "out"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_root("sf0.01")
