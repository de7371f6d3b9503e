from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchlens.operators.groups import GROUP_LIMIT_SETTING
from batchlens.runtime import BROADCAST_LIMIT_SETTING, create_session
from tests.awkward_plant import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        "-Duser.timezone=UTC",
    ]
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Copenhagen",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Create a session with low thresholds so small inputs exercise the large-input code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(GROUP_LIMIT_SETTING, "150")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
