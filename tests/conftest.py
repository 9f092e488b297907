"""Shared fixtures for the Spark session and dataset directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabstand.session import get_session
from tests.support.awkward import write_dataset

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "FATAL",
    }
    session = get_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_sample(samples: Path) -> str:
    """Return the path to a sample with enough trips to measure estimation and model error."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def dataset(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset combining the smallest sample with the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("dataset")
    return write_dataset(
        data_dir, samples / "sf0.001", with_sample=True, with_awkward=True
    )


@pytest.fixture(scope="session")
def awkward(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of only the edge-case rows, which span few days and so produce few files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return write_dataset(
        data_dir, samples / "sf0.001", with_sample=False, with_awkward=True
    )


@pytest.fixture(scope="session")
def empty(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with lookup tables but no trips, files, requests or feeds."""
    data_dir = tmp_path_factory.mktemp("empty")
    return write_dataset(
        data_dir, samples / "sf0.001", with_sample=False, with_awkward=False
    )
