"""Shared fixtures: one local Spark session and table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from table_checks import data_dir
from tessera.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    builder = SparkSession.builder.master("local[4]").appName("tessera-tests")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "8",
                 "spark.default.parallelism": "8",
                 "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                 "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")
