"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import sys
from pathlib import Path

import pytest

from tablerefinery.session import build_session
from tablerefinery.sinks.warehouse import Warehouse
from tests.support.awkward import LARGE_DATA_SETTINGS, make_edge_case_tables
from tests.support.tables import write_raw_tables

pytest.register_assert_rewrite("tests.support.compare")

# The suite runs thousands of tiny queries, so compiling code and setting file permissions dominate the runtime.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism="
    + ("vfork" if sys.platform == "linux" else "posix_spawn"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition and hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for the duration of a test."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings):
    """Force jobs to use their large-table code paths."""
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def tables(spark, tmp_path):
    """Factory that writes raw tables from lists of dicts and returns their directory; omitted tables are empty."""
    return lambda **rows_by_table: write_raw_tables(
        tmp_path / "tables", **rows_by_table
    )


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over all three datasets, using the large-table settings for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    """Parametrize over the non-empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
