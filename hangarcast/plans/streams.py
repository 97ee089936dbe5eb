"""Streaming jobs, each run until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators.sensor_files import with_mean
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    READINGS,
    SAVED_TREE,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.runtime import scratch_folder
from hangarcast.sources import schemas
from hangarcast.streaming import days, retraining, sensors


def stream_ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sensor means as per-flight files arrive."""
    files_df = FleetDataset(spark, data_dir).stream(FILES, schemas.SENSOR_FILES)
    return with_mean(
        sensors.ingest_files(files_df, scratch_folder(spark, "totals")).result()
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor stream into a table with one reading per flight and timestamp."""
    return sensors.deduplicate(
        _read_sensor_stream(spark, data_dir), scratch_folder(spark, "readings")
    ).result()


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each aircraft's readings into hourly windows and count late arrivals."""
    stream = sensors.track_hours(
        _read_sensor_stream(spark, data_dir), scratch_folder(spark, "hours")
    )
    return with_mean(stream.result())


def stream_operating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's readings. Sessions can span flights and day boundaries."""
    stream = sensors.track_sessions(
        _read_sensor_stream(spark, data_dir), scratch_folder(spark, "sessions")
    )
    return with_mean(stream.result())


def stream_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a flight's readings stay above a threshold, ignoring isolated spikes."""
    return sensors.raise_alerts(
        _read_sensor_stream(spark, data_dir), scratch_folder(spark, "alerts")
    ).result()


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score utilization rows as they are loaded, keeping one prediction per aircraft and day."""
    fleet = FleetDataset(spark, data_dir)
    return days.track_predictions(
        fleet.stream(UTILIZATION, schemas.UTILIZATION),
        fleet.source(READINGS),
        fleet.source(SAVED_TREE),
        scratch_folder(spark, "predictions"),
    ).result()


def stream_label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update labels from the utilization and maintenance event streams."""
    fleet = FleetDataset(spark, data_dir)
    return days.track_labels(
        fleet.stream(UTILIZATION, schemas.UTILIZATION),
        fleet.stream(MAINTENANCE, schemas.MAINTENANCE_LOG),
        scratch_folder(spark, "labels"),
    ).result()


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, retrain quarterly, and report when a better model was promoted."""
    fleet = FleetDataset(spark, data_dir)
    location = scratch_folder(spark, "retraining")
    predictions_df = retraining.score_and_retrain(
        fleet.stream(UTILIZATION, schemas.UTILIZATION),
        fleet.stream(MAINTENANCE, schemas.MAINTENANCE_LOG),
        fleet.source(SAVED_TREE),
        location,
    ).result()
    return retraining.build_retraining_report(spark, location, predictions_df)


def _read_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetDataset(spark, data_dir).stream(READINGS, schemas.SENSOR_READINGS)
