"""Sensor statistics at the flight, daily and fleet level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hangarcast.jobs.ingest import consolidate
from hangarcast.learning.regimes import cluster_profiles
from hangarcast.operators import readings, sensor_trends
from hangarcast.operators.daily_means import compute_daily_means
from hangarcast.operators.sensor_files import build_flight_catalog
from hangarcast.plans.fleet import (
    FILES,
    READINGS,
    STORED_MEANS,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.runtime import scratch_folder


def sensor_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live readings into one mean per aircraft and day."""
    count_exprs = count("*").alias("readings"), count_distinct("flight_id").alias(
        "flights"
    )
    return compute_daily_means(
        FleetDataset(spark, data_dir).table(READINGS), *count_exprs
    )


def consolidate_sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge files, live readings and stored means into a daily history and forward-fill gaps."""
    fleet = FleetDataset(spark, data_dir)
    return consolidate(
        spark,
        files=fleet.source(FILES),
        readings=fleet.source(READINGS),
        stored=fleet.source(STORED_MEANS),
        utilization=fleet.source(UTILIZATION),
        output=scratch_folder(spark, "history"),
    )


def flight_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recorded flights with their route and time range."""
    return build_flight_catalog(FleetDataset(spark, data_dir).table(FILES))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each flight's five-minute sensor time series."""
    return readings.detect_gaps(FleetDataset(spark, data_dir).table(READINGS))


def flight_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the linear trend of each flight's readings."""
    return readings.summarize_flights(FleetDataset(spark, data_dir).table(READINGS))


def cluster_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flights into four operating regimes by sensor level and variability."""
    return cluster_profiles(
        readings.compute_flight_profiles(FleetDataset(spark, data_dir).table(READINGS))
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor percentiles per aircraft for setting alert thresholds."""
    return readings.estimate_aircraft_percentiles(
        FleetDataset(spark, data_dir).table(READINGS)
    )


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft, aircraft-days and flights with readings, by month and overall."""
    return readings.estimate_fleet_activity(
        FleetDataset(spark, data_dir).table(READINGS)
    )


def sensor_before_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily sensor mean over the two weeks before an unscheduled event."""
    fleet = FleetDataset(spark, data_dir)
    return sensor_trends.compute_pre_event_profile(fleet.live_means(), fleet.events())


def sensor_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily mean's z-score against the aircraft's previous 30 days."""
    return sensor_trends.compute_anomaly_scores(
        FleetDataset(spark, data_dir).live_means()
    )


def smooth_sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA and upper CUSUM of each aircraft's daily means to detect gradual wear."""
    return sensor_trends.compute_smoothed_trend(
        FleetDataset(spark, data_dir).live_means()
    )
