"""Mean sensor values per aircraft and day, from readings, raw files or the sensor store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from hangarcast.defaults import AIRCRAFT_DAY_KEY, SAMPLE_ROWS
from hangarcast.functions.numbers import all_not_null, is_finite
from hangarcast.functions.times import DateRange, parse_date
from hangarcast.operators.columns import require_columns
from hangarcast.operators.sensor_files import (
    add_totals,
    get_file_totals,
    compute_file_stats,
    with_mean,
)

MEAN_COLUMNS = (*AIRCRAFT_DAY_KEY, "sensor_avg")


def is_valid_reading(*required_cols: str) -> Column:
    """Return whether a reading has a finite value and non-null ``required_cols``. Never null."""
    return all_not_null([*required_cols, "value"]) & is_finite("value")


def compute_daily_means(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Average all valid readings per aircraft-day, so longer flights carry more weight.

    ``extra_aggs`` are additional aggregates over the same readings.
    """
    valid_readings = readings.filter(is_valid_reading(*AIRCRAFT_DAY_KEY))
    return valid_readings.groupBy(*AIRCRAFT_DAY_KEY).agg(
        *extra_aggs, avg("value").alias("sensor_avg")
    )


def compute_means_from_file_stats(file_stats: DataFrame) -> DataFrame:
    """Compute daily means from per-file statistics, weighting every reading equally."""
    return with_mean(add_totals(get_file_totals(file_stats))).select(*MEAN_COLUMNS)


def file_means(files: DataFrame) -> DataFrame:
    """Compute daily means from raw sensor files, skipping unparseable data."""
    return compute_means_from_file_stats(compute_file_stats(files))


def preview_means(daily_means: DataFrame) -> DataFrame:
    """Return the first ``SAMPLE_ROWS`` daily means, ordered by aircraft and day, for inspection."""
    return daily_means.orderBy(*AIRCRAFT_DAY_KEY).limit(SAMPLE_ROWS)


def flatten_stored_means(stored_means: DataFrame) -> DataFrame:
    """Add top-level key columns and ``sensor_avg``; an invalid date string yields a null day."""
    require_columns(stored_means, ["mean_key", "mean_value"], "sensor store")
    return stored_means.withColumns(
        {
            "aircraft_id": col("mean_key.aircraft"),
            "day": parse_date(col("mean_key.day_text")),
            "sensor_avg": col("mean_value"),
        }
    )


def prune_month_partitions(stored_means: DataFrame, date_range: DateRange) -> DataFrame:
    """Prune partitions outside the date range, if the store is partitioned by month."""
    if "month" not in stored_means.columns:
        return stored_means
    return stored_means.filter(date_range.from_month_start().covers(col("month")))


def filter_valid_stored_means(stored_means: DataFrame) -> DataFrame:
    """Return stored rows with an aircraft id, a valid date and a finite mean, keeping duplicates."""
    return (
        flatten_stored_means(stored_means)
        .filter(_is_valid_mean())
        .select(*MEAN_COLUMNS)
    )


def filter_invalid_stored_means(stored_means: DataFrame) -> DataFrame:
    """Return the original key and value of stored rows that fail validation."""
    return (
        flatten_stored_means(stored_means)
        .filter(~_is_valid_mean())
        .select("mean_key", "mean_value")
    )


def _is_valid_mean() -> Column:
    return all_not_null(MEAN_COLUMNS) & is_finite("sensor_avg")
