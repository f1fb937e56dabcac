"""Shared fixtures for the Spark session and test data exports."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.skewed import write_skewed_export
from tests.support import NO_BROADCAST, settings
from wardveil.session import build_session
from wardveil.sources.scratch import Scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    overrides = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("tests", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def skewed(medium: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_skewed_export(medium, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(params=["medium", "skewed"])
def export(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the medium export, then a skewed one (hot keys, extra nulls) with broadcast joins off."""
    with settings(spark, NO_BROADCAST if request.param == "skewed" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
