"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from demandloom.session import build_session
from tests.odd_snapshot import write_edge_case_snapshot

# The tests run many tiny jobs, so tune the JVM for fast JIT compilation and cheap process spawning.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            _JVM_OPTIONS if os.uname().sysname == "Linux" else ""
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("demandloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample snapshots ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small snapshot with every kind of data quality issue and return its path."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"), seed=1)
