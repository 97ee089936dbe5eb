"""Data quality checks for source tables and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators import feature_stats, quality, recorders, sensor_files
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    READINGS,
    UTILIZATION,
    FleetDataset,
)


def audit_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that would break, bias or be excluded from the training matrix."""
    fleet = FleetDataset(spark, data_dir)
    return quality.audit_sources(fleet.table(UTILIZATION), fleet.table(MAINTENANCE))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and positive labels dropped from the matrix due to unmatched join keys."""
    fleet = FleetDataset(spark, data_dir)
    files_with_readings = sensor_files.filter_files_with_readings(fleet.table(FILES))
    return quality.compute_monthly_coverage(
        fleet.raw_usage(), files_with_readings, fleet.events()
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under another name, which cause double counting."""
    return sensor_files.find_duplicate_files(FleetDataset(spark, data_dir).table(FILES))


def shared_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with overlapping flights under one registration, which corrupt its daily mean."""
    return recorders.find_overlapping_flights(
        FleetDataset(spark, data_dir).table(READINGS)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive identical sensor readings within a flight."""
    return recorders.find_stuck_runs(FleetDataset(spark, data_dir).table(READINGS))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency per source to show when labels and daily means are final."""
    fleet = FleetDataset(spark, data_dir)
    return quality.compute_delivery_latency_curves(
        {
            FILES: sensor_files.filter_valid_files(fleet.table(FILES)).select(
                "day", "arrived_at"
            ),
            READINGS: fleet.table(READINGS).select("ts", "received_at"),
            UTILIZATION: fleet.table(UTILIZATION).select("timeid", "loaded_at"),
            MAINTENANCE: fleet.table(MAINTENANCE).select("starttime", "logged_at"),
        }
    )


def feature_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates the positive and negative classes."""
    return feature_stats.compute_class_separation(
        FleetDataset(spark, data_dir).matrix()
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feature into up to 32 approximate quantile bins to show where risk increases."""
    return feature_stats.compute_quantile_bins(FleetDataset(spark, data_dir).lines())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift relative to the training matrix."""
    fleet = FleetDataset(spark, data_dir)
    return feature_stats.compute_monthly_drift(fleet.usage(), fleet.lines())
