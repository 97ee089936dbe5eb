"""Source for a folder of raw per-flight sensor files.

Functions that run on executors are nested so that they are pickled by value, which means
executors do not need this library installed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    replace,
    substring_index,
    timestamp_millis,
    udf,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from hangarcast.functions.file_names import SUFFIX
from hangarcast.runtime import hadoop_path, create_literal_table, materialize
from hangarcast.sources.tables import STREAM_OPTIONS

# Approximate maximum files and bytes per read task. TASK_FILES is also the listing batch size.
TASK_FILES, TASK_BYTES = 10_000, 128 * 2**20

_ENTRY_SCHEMA = "path string, is_folder boolean, size long, millis long"
_HIDDEN_NAME_PATTERN = r"^(\.|_[^=]*\z)"


@dataclass(frozen=True)
class SensorFolder:
    """Reads a folder's ``*.csv`` files as rows of ``file_name``, ``arrived_at`` and ``content``.

    ``path`` may be a glob. ``arrived_at`` is the modification time. Filters on it or on the file
    name prune files before they are opened. Subfolders such as ``_temporary`` are ignored.

    Spark's file scan holds the entire listing in one process, and skips empty files and those
    whose name starts with ``_`` or ``.``. This source therefore lists the folder into a table and
    reads the files with PyArrow on the executors. On a file system that only Hadoop supports,
    disable ``fetch_skipped`` to use Spark's file scan alone.
    """

    path: str
    recursive: bool = False
    fetch_skipped: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the folder. Raise if ``path`` matches nothing."""
        if not self.fetch_skipped:
            return self._scan(spark.read)
        root_uri, matches = _expand_glob(spark, self.path)
        if matches.isEmpty():
            raise AnalysisException(
                f"[PATH_NOT_FOUND] Path does not exist: {self.path}"
            )
        return _read_file_contents(root_uri, self._files_below(root_uri, matches))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files Spark scans. ``streaming.sensors.ingest_folder`` adds skipped files."""
        return self._scan(spark.readStream.options(**STREAM_OPTIONS))

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Read the hidden and empty files currently in the folder, which Spark's scan skips."""
        root_uri, matches = _expand_glob(spark, self.path)
        is_skipped = _basename().rlike(_HIDDEN_NAME_PATTERN) | (col("size") == 0)
        return _read_file_contents(
            root_uri, self._files_below(root_uri, matches).filter(is_skipped)
        )

    def _files_below(self, root_uri: str, entries: DataFrame) -> DataFrame:
        """List the sensor files in or under ``entries``, traversing folders breadth-first."""
        should_descend = ~_basename().rlike(_HIDDEN_NAME_PATTERN) & (
            lit(self.recursive) | _basename().contains("=")
        )
        folders = entries.filter("is_folder")
        while not folders.isEmpty():
            children = _list_folder_entries(root_uri, folders)
            entries = entries.union(children)
            folders = children.filter(col("is_folder") & should_descend)
        return entries.filter(~col("is_folder") & _basename().endswith(SUFFIX))

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        raw_files = reader.text(
            self.path,
            wholetext=True,
            pathGlobFilter=f"*{SUFFIX}",
            recursiveFileLookup=self.recursive,
        )
        # Spark percent-encodes the name. Escape "+" so url_decode does not turn it into a space.
        encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        return raw_files.select(
            url_decode(encoded_name).alias("file_name"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            col("value").alias("content"),
        )


def _basename() -> Column:
    return substring_index("path", "/", -1)


def _expand_glob(spark: SparkSession, location: str) -> tuple[str, DataFrame]:
    """Return the root URI of a path or glob, and the files and folders that it matches."""
    root_uri, patterns = _parse_glob(spark, location)
    file_system, path = FileSystem.from_uri(root_uri)
    info = file_system.get_file_info(path)
    entry = (
        info.path,
        info.type == FileType.Directory,
        info.size or 0,
        (info.mtime_ns or 0) // 10**6,
    )
    entries = create_literal_table(spark, [entry], _ENTRY_SCHEMA).filter(
        lit(info.type != FileType.NotFound)
    )
    for pattern in patterns:
        entries = _list_folder_entries(root_uri, entries.filter("is_folder"), pattern)
    return root_uri, entries


def _list_folder_entries(
    root_uri: str, folders: DataFrame, pattern: re.Pattern | None = None
) -> DataFrame:
    """List the direct children of ``folders`` in parallel and materialize the result."""

    def iter_entries(file_system: FileSystem, folder: str) -> Iterator[tuple]:
        if not isinstance(file_system, LocalFileSystem):
            for info in file_system.get_file_info(
                FileSelector(folder, allow_not_found=True)
            ):
                yield info.path, not info.is_file, info.size or 0, (
                    info.mtime_ns or 0
                ) // 10**6
            return
        # Unlike PyArrow, os.scandir does not load the entire listing into memory.
        with suppress(FileNotFoundError), os.scandir(folder) as dir_entries:
            for entry in dir_entries:
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    if entry.is_dir() or entry.is_file():
                        yield entry.path, entry.is_dir(), stat.st_size, stat.st_mtime_ns // 10**6

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(root_uri)
        entries = (
            entry
            for batch in batches
            for folder in batch["path"].to_pylist()
            for entry in iter_entries(file_system, folder)
            if pattern is None or pattern.fullmatch(entry[0].rpartition("/")[2])
        )
        while chunk := list(islice(entries, TASK_FILES)):
            yield pa.record_batch(
                dict(zip(("path", "is_folder", "size", "millis"), zip(*chunk)))
            )

    num_partitions = folders.sparkSession.sparkContext.defaultParallelism
    return materialize(
        folders.select("path")
        .repartition(num_partitions)
        .mapInArrow(list_folders, _ENTRY_SCHEMA)
    )


def _read_file_contents(root_uri: str, files: DataFrame) -> DataFrame:
    """Distribute the listed files evenly across partitions, regardless of folder, and read them."""
    spark, file_system_cache = files.sparkSession, []

    # Use a row-at-a-time UDF: Arrow batches are sized by the input paths, not the file contents.
    @udf("binary", useArrow=False)
    def read_file(path: str) -> bytes:
        if not file_system_cache:
            file_system_cache.append(FileSystem.from_uri(root_uri)[0])
        with file_system_cache[0].open_input_file(path) as file:
            return file.read()

    estimated_tasks = (
        count("*") / TASK_FILES + coalesce(F.sum("size"), lit(0)) / TASK_BYTES
    )
    num_partitions = max(
        files.agg(ceil(estimated_tasks)).first()[0],
        spark.sparkContext.defaultParallelism,
    )
    return files.repartition(num_partitions, "path").select(
        _basename().alias("file_name"),
        timestamp_millis("millis").cast("timestamp_ntz").alias("arrived_at"),
        read_file("path").cast("string").alias("content"),
    )


def _parse_glob(spark: SparkSession, location: str) -> tuple[str, list[re.Pattern]]:
    """Split a glob into its wildcard-free root URI and a regex for each remaining path segment."""
    file_system, path = hadoop_path(spark, location)
    glob = spark._jvm.org.apache.hadoop.fs.GlobPattern
    path = file_system.makeQualified(path)
    patterns: list[re.Pattern] = []
    while glob(path.toUri().getPath()).hasWildcard():
        patterns.insert(
            0, re.compile(glob(path.getName()).compiled().pattern(), re.DOTALL)
        )
        path = path.getParent()
    return path.toUri().toASCIIString(), patterns
