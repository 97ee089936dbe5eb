"""Jobs that ingest raw sensor files into tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.times import DateRange, as_date
from hangarcast.jobs.output import publishing
from hangarcast.jobs.sensor_input import SENSOR_FAULTS, SensorMode, load_daily_means
from hangarcast.operators.daily_means import (
    preview_means,
    is_valid_reading,
    filter_valid_stored_means,
)
from hangarcast.operators.sensor_files import (
    get_file_errors,
    file_readings,
    get_file_totals,
    compute_file_stats,
)
from hangarcast.operators.sensor_history import build_daily_history
from hangarcast.operators.utilization import raw_usage
from hangarcast.runtime import materialize
from hangarcast.sources import Source
from hangarcast.sources.mean_store import MEANS, write_means

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession, files: Source, store: str, *, tag: str = "run"
) -> DataFrame:
    """Aggregate per-flight files into daily means and overwrite the Avro store.

    Downstream jobs then read one row per aircraft-day instead of every reading. Returns the
    stored means.
    """
    means, errors = load_daily_means(files.read(spark), SensorMode.FILES)
    with publishing(spark, store, tag) as out:
        out.quarantine(errors, SENSOR_FAULTS)
        means_table = write_means(means, out.path(MEANS))
    stored_means = filter_valid_stored_means(means_table.read(spark))
    for row in preview_means(stored_means).collect():
        log.info("Sample mean: aircraft %s on %s: %.3f", *row)
    return stored_means


def backfill(
    spark: SparkSession,
    *,
    stored: Source,
    files: Source,
    first_day: date | str,
    last_day: date | str,
    store: str,
) -> DataFrame:
    """Publish a new version of the stored means with a date range recomputed from raw files.

    ``store`` may be the location that ``stored`` reads from, because the new version only becomes
    visible once fully written. Returns the new means with an ``origin`` column.
    """
    period = DateRange(as_date(first_day), as_date(last_day))
    in_range = period.covers(col("day"))
    existing, invalid_means = load_daily_means(stored.read(spark), SensorMode.STORE)
    rebuilt, errors = load_daily_means(files.read(spark), SensorMode.FILES, period)
    with publishing(spark, store, "backfill") as out:
        out.quarantine(invalid_means, "stored_rows")
        out.quarantine(errors, SENSOR_FAULTS)
        means_table = write_means(
            existing.filter(~in_range).unionByName(rebuilt), out.path(MEANS)
        )
    origin = when(in_range, "rebuilt").otherwise("kept")
    return filter_valid_stored_means(means_table.read(spark)).withColumn(
        "origin", origin
    )


def consolidate(
    spark: SparkSession,
    *,
    files: Source,
    readings: Source,
    stored: Source,
    utilization: Source,
    output: str,
) -> DataFrame:
    """Publish and return a gap-filled daily ``history`` that combines all three sensor sources.

    See ``build_daily_history`` for source precedence. Invalid input is quarantined.
    """
    file_stats = materialize(compute_file_stats(files.read(spark)))
    live_readings = readings.read(spark)
    means, invalid_means = load_daily_means(stored.read(spark), SensorMode.STORE)
    history = build_daily_history(
        get_file_totals(file_stats),
        live_readings,
        means,
        raw_usage(utilization.read(spark)),
    )
    with publishing(spark, output) as out:
        out.quarantine(get_file_errors(file_stats), SENSOR_FAULTS)
        out.quarantine(
            live_readings.filter(~is_valid_reading(*AIRCRAFT_DAY_KEY)), "readings"
        )
        out.quarantine(invalid_means, "stored_rows")
        return out.write(history, "history")


def extract_readings(spark: SparkSession, files: Source, output: str) -> DataFrame:
    """Parse sensor files into a typed table of readings, then publish and return it."""
    readings = file_readings(files.read(spark))
    with publishing(spark, output) as out:
        return out.write(readings, "readings")


def validate(spark: SparkSession, files: Source, output: str) -> DataFrame:
    """Publish the files and lines that fail ingest validation so they can be resent."""
    errors = get_file_errors(compute_file_stats(files.read(spark)))
    with publishing(spark, output) as out:
        return out.quarantine(errors, SENSOR_FAULTS).result()
