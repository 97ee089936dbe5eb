"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hangarcast.runtime import build_session
from tests.compare import get_physical_plan
from tests.odd_rows import write_empty_fleet, write_edge_case_fleet


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    spark_conf = {
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler; its overhead outweighs the gain on small inputs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            f"-Dderby.stream.error.file={derby_log}"
        ),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write, since jobs only return a scan of their output."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    """Path to a dataset large enough for model accuracy assertions."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(small_fleet: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the small fleet dataset with an extra row for each edge case."""
    return write_edge_case_fleet(small_fleet, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_fleet(small_fleet: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty except for the saved model."""
    return write_empty_fleet(small_fleet, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sensor_folder(odd_fleet: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset's sensor files to disk and return their directory."""
    sensor_dir = tmp_path_factory.mktemp("files")
    for row in pq.read_table(f"{odd_fleet}/sensor_files.parquet").to_pylist():
        (sensor_dir / row["file_name"]).write_bytes(row["content"].encode())
    return str(sensor_dir)
