from __future__ import annotations

import os
from pathlib import Path

import pytest

from changelake.session import build_session
from changelake.store.lakehouse import Lakehouse
from tests.support.odd_tables import generate_edge_case_tables, write_tables

SPARK_CONF = {
    "spark.driver.memory": "6g",
    # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Let test sessions share Spark's generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Dates and hours must be in UTC regardless of the session time zone, so test with an unusual offset (UTC+05:45).
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories: sample data at three scale factors, plus generated edge-case and empty tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "sample": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "odd": write_tables(
            generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
        ),
        "empty": write_tables({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "store")
