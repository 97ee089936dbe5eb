"""File-based and JDBC table sources."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from hangarcast.runtime import hadoop_path

log = logging.getLogger(__name__)

STREAM_OPTIONS = {
    # By default a stream silently skips a file that is a week older than the newest it has seen.
    "maxFileAge": "36500d",
    # Process a backlog in batches so that an interruption does not lose all progress.
    "maxFilesPerTrigger": "20000",
}

# Matches a password in a connection property or in a user:password@host URL.
_PASSWORD_PATTERN = re.compile(r"(?i)(?:password|pwd)=[^;&]*|[:/][^:/@;?]+(?=@)")


class Source(Protocol):
    """Anything that a job can read as a DataFrame.

    Its ``repr`` must uniquely identify it, because a resumed run compares sources by ``repr``.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as a DataFrame."""


@dataclass(frozen=True)
class FileTable:
    """A table in a file or folder, in any format that Spark reads."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table."""
        return spark.read.load(self.path, format=self.format, **self.options)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        path = self.path
        file_system, jvm_path = hadoop_path(spark, path)
        if file_system.isFile(jvm_path):
            # Spark only streams folders and globs, so express a single file as a glob.
            folder = file_system.makeQualified(jvm_path).getParent().toString()
            path = f"{folder}/{{{jvm_path.getName()}}}"
        options = {**STREAM_OPTIONS, **self.options}
        return spark.readStream.load(path, format=self.format, schema=schema, **options)


@dataclass(frozen=True)
class DatabaseTable:
    """A table read through JDBC, with column pruning and predicate pushdown.

    ``properties`` holds the credentials and any other connection settings. Without ``split_by``
    one task reads the whole table, so partition a large table by a numeric, date or timestamp
    column. ``bounds``, by default that column's min and max, only sets the stride of the
    ``connections`` partitions: rows outside the bounds are still read. ``database`` identifies
    the connection in logs and resumed runs: it is a hash of the URL and properties, excluding
    the password.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    bounds: tuple[Any, Any] | None = None
    connections: int = 8
    fetch_size: int = 10_000
    database: str = field(init=False)

    def __post_init__(self) -> None:
        if self.bounds and not self.split_by:
            raise ValueError("bounds can only be given together with split_by")
        connection = ";".join(
            [self.url, *sorted(f"{k}={v}" for k, v in self.properties.items())]
        )
        digest = hashlib.sha256(
            _PASSWORD_PATTERN.sub("", connection).encode()
        ).hexdigest()
        object.__setattr__(self, "database", digest[:16])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table, with timestamps as ``timestamp_ntz``."""
        defaults = {"fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true"}
        read_jdbc = partial(
            spark.read.jdbc, self.url, properties={**defaults, **self.properties}
        )
        if not self.split_by:
            log.warning(
                "Reading %s through one connection; set split_by to spread it",
                self.table,
            )
            return read_jdbc(self.table)
        column = f'"{self.split_by}"'
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table}) ends"
        lower, upper = self.bounds or read_jdbc(bounds_query).first()
        return read_jdbc(
            self.table,
            predicates=_build_partition_predicates(
                column, lower, upper, self.connections
            ),
        )


def _build_partition_predicates(
    column: str, lower: Any, upper: Any, num_partitions: int
) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one.

    Spark's ``partitionColumn`` option does the same, but does not support ``timestamp_ntz``.
    """
    if isinstance(lower, str):
        bound_type = date if len(lower) == len("YYYY-MM-DD") else datetime
        lower, upper = bound_type.fromisoformat(lower), bound_type.fromisoformat(upper)
    if lower == upper or num_partitions < 2:
        return ["1 = 1"]
    split_points = sorted(
        {
            lower + (upper - lower) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )
    boundaries = [
        f"'{point}'" if isinstance(point, date) else str(point)
        for point in split_points
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ),
        f"{column} >= {boundaries[-1]}",
    ]
