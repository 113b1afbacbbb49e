"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ccikit.sources import schemas


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[*]").appName("ccikit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoint")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


DEFAULT_BIRTH = dt.datetime(1960, 6, 15, 14, 30)
DEFAULT_START = dt.date(2015, 6, 1)


def conditions_frame(spark, rows):
    """Diagnosis rows (person_id, type, start, end, code, vocabulary) with declared types."""
    return spark.createDataFrame(rows, schemas.struct_of("condition_occurrence", schemas.SCORING_CONDITION_COLUMNS))


def persons_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.struct_of("person", schemas.SCORING_PERSON_COLUMNS))


def as_dict(df, key="person_id", value="comorbidity_score"):
    return {r[key]: r[value] for r in df.collect()}
