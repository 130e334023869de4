"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from lotwise.session import build_session
from lotwise.sources import scratch
from tests.support.datasets import Dataset, write_edge_case_tables, write_first_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("lotwise-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def own_scratch(monkeypatch, tmp_path_factory):
    """Provide an isolated scratch directory for the current test."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(spark, data_root, tmp_path_factory):
    return Dataset(spark, data_root / "sf0.01", tmp_path_factory.mktemp("stages"))


@pytest.fixture(scope="session")
def small(spark, data_root, tmp_path_factory):
    return Dataset(spark, data_root / "sf0.001", tmp_path_factory.mktemp("stages"))


@pytest.fixture(scope="session")
def awkward(spark, data_root, tmp_path_factory):
    data_dir = write_edge_case_tables(
        data_root / "sf0.01", tmp_path_factory.mktemp("awkward")
    )
    return Dataset(spark, data_dir, tmp_path_factory.mktemp("stages"))


@pytest.fixture(scope="session")
def empty(spark, data_root, tmp_path_factory):
    data_dir = write_first_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty"), rows=0
    )
    return Dataset(spark, data_dir, tmp_path_factory.mktemp("stages"))
