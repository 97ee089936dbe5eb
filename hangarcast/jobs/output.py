"""Helpers for writing a job run's results and quarantined input."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hangarcast.runtime import background, write_table
from hangarcast.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
METRICS = "metrics"


@dataclass(frozen=True)
class JobOutput:
    """A job run's output directory. ``meanwhile(action, *args)`` submits a background write."""

    version: Version
    meanwhile: Callable[..., Future]

    def path(self, name: str) -> str:
        """Return the path of a named dataset in this run's output."""
        return self.version.path(name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame as Parquet and return the written table."""
        return write_table(df, self.path(name))

    def report(self, metrics: DataFrame) -> None:
        """Write a small DataFrame as the run's ``metrics`` and log each row."""
        for row in self.write(metrics, METRICS).collect():
            log.info("Metrics: %s", row.asDict())

    def quarantine(self, invalid_df: DataFrame, name: str) -> Future[DataFrame]:
        """Asynchronously write invalid rows to quarantine and log their count if there are any."""
        return self.meanwhile(self._set_aside, invalid_df, f"{QUARANTINE}/{name}")

    def _set_aside(self, invalid_df: DataFrame, name: str) -> DataFrame:
        quarantined_df = self.write(invalid_df.hint("rebalance"), name)
        row_count = quarantined_df.count()
        if row_count:
            log.warning("Set %d rows aside in %s", row_count, self.path(name))
        return quarantined_df


@contextmanager
def publishing(
    spark: SparkSession, location: str, tag: str = "run"
) -> Iterator[JobOutput]:
    """Publish the block's writes as the new version at ``location``, only if they all succeed."""
    with VersionedFolder(spark, location).publish(tag) as version, background(
        spark
    ) as submit:
        yield JobOutput(version, submit)
    log.info("Published %s", version.folder)
