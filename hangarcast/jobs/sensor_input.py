"""Load daily sensor means from either raw files or the precomputed store."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hangarcast.functions.times import ALL_DATES, DateRange
from hangarcast.operators.daily_means import (
    prune_month_partitions,
    compute_means_from_file_stats,
    filter_invalid_stored_means,
    filter_valid_stored_means,
)
from hangarcast.operators.sensor_files import (
    get_file_errors,
    filter_files_by_period,
    compute_file_stats,
)
from hangarcast.runtime import materialize

SENSOR_FAULTS = "sensor_faults"


class SensorMode(str, Enum):
    """Sensor source type: raw per-flight files or daily means stored by the ingest job."""

    FILES = "files"
    STORE = "store"

    @classmethod
    def _missing_(cls, value: object) -> None:
        raise ValueError(f"Unknown sensor mode {value!r}; use 'files' or 'store'")


def load_daily_means(
    sensors: DataFrame, mode: SensorMode, period: DateRange = ALL_DATES
) -> tuple[DataFrame, DataFrame]:
    """Return the daily means for a date range, along with the invalid input records.

    Raw text is by far the largest input, so it is parsed only once for both results, and files
    dated outside the range are skipped before parsing.
    """
    if mode is SensorMode.STORE:
        stored_means = prune_month_partitions(sensors, period)
        means = filter_valid_stored_means(stored_means).filter(
            period.covers(col("day"))
        )
        return means, filter_invalid_stored_means(stored_means)
    file_stats = materialize(
        compute_file_stats(filter_files_by_period(sensors, period))
    )
    return compute_means_from_file_stats(file_stats), get_file_errors(file_stats)
