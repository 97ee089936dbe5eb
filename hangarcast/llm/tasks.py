"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hangarcast
from hangarcast.llm.arrays import lengths_to_offsets, mark_run_starts
from hangarcast.runtime import hadoop_path, materialize, scratch_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text is processed in slices of about this many bytes. A single longer text is never split.
SLICE_BYTES = 500_000

Columns = Mapping[str, Sequence]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices sized by the first of ``columns``."""
    _prepare_session(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[row_slice] for array in arrays))
            for row_slice in split_by_size(arrays[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)(*columns)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with ``func``, which yields its output as named columns."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            batch = pa.record_batch(
                {name: columns[name] for name in arrow_schema.names},
                schema=arrow_schema,
            )
            if batch.num_rows:
                yield batch

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to row slices sized by ``text_col``. Each may produce any number of rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in split_by_size(batch[text_col])
        )

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[dict[str, np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``group_cols``, then ``sort_cols``.

    Intended for numeric data with millions of groups of bounded size, where the overhead of one
    Python call per group would exceed the cost of the computation.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = np.flatnonzero(
                mark_run_starts(*(batch[name].to_numpy() for name in group_cols))
            )[-1]
            if last_group_start:
                yield func(to_numpy_arrays([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield func(to_numpy_arrays(buffer))

    return map_batches(
        rows.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols),
        process_partition,
        schema,
    )


def to_numpy_arrays(batches: Sequence[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Concatenate one or more batches into NumPy arrays keyed by column name."""
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def split_by_size(values: pa.Array) -> list[slice]:
    """Split an array of strings or lists into slices of about ``SLICE_BYTES`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(mark_run_starts(offsets // SLICE_BYTES))[1:].tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(values)])
    ]


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(CLEANUP_SETTING)
    conf.set(CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(CLEANUP_SETTING, previous_value)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set an Arrow batch size limit if none is configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    package_dir = Path(hangarcast.__file__).parent
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, path = hadoop_path(
        spark, f"{scratch_folder(spark, 'code')}/hangarcast-tasks.zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _initialized_contexts.add(spark.sparkContext)
