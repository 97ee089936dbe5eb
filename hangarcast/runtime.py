"""Spark session setup and helpers for materialization, caching and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sensor files are a few kilobytes each; the default would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("hangarcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory that all executors can access, deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    scratch_dir = f"{shared_dir.rstrip('/')}/hangarcast-{purpose}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss.

    The data is retained until it is released, its ``scratch_scope`` exits or the application ends.
    """
    scratch_dir = scratch_folder(rows.sparkSession, "table")
    materialized_df = write_table(rows, f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    _tables_in_scope.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_paths.pop(df, None):
            file_system, path = hadoop_path(df.sparkSession, scratch_dir)
            file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the DataFrames that this thread materialized inside the block.

    Intended for long-lived sessions. Write or collect results inside the block, as they may
    depend on those DataFrames.
    """
    token = _tables_in_scope.set(materialized_dfs := [])
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        release(*materialized_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk until exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action in a background thread.

    On exit, wait for all submitted actions and raise if any of them failed.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[..., Any], *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, action: Callable[..., Any], *iterables: Iterable
) -> list:
    """Map ``action`` over ``iterables`` concurrently. Meant for a few independent Spark actions."""
    with background(spark) as submit:
        futures = [submit(action, *args) for args in zip(*iterables, strict=True)]
    return [future.result() for future in futures]


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of a model's nodes, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
