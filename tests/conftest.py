"""Shared fixtures: a local Spark session and the test data directory."""

import os
import time
from pathlib import Path

import pytest

from mansard.session import create_session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark converts collected timestamps to Python's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        create_session_builder("mansard-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
