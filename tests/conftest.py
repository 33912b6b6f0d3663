"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-test-ck-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyloom-test-")


def line_table(spark, lines, file="f.txt", start_id=1):
    """A line table (line_id, file, line_no, line) built from Python strings."""
    rows = [(start_id + i, file, i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no int, line string")


def write_table(spark, root, name, df):
    df.write.parquet(os.path.join(root, f"{name}.parquet"))
