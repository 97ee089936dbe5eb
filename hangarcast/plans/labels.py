"""Queries for labels, event statistics and usage history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators import events, history, labels, reliability
from hangarcast.operators.utilization import get_distinct_usage_days
from hangarcast.plans.fleet import (
    MAINTENANCE,
    READINGS,
    REGISTER,
    UTILIZATION,
    FleetDataset,
)

REGISTER_DATE = date(2016, 11, 30)


def distinct_horizon_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aircraft-days in the seven-day horizon leading up to an unscheduled event."""
    return labels.count_horizon_events(FleetDataset(spark, data_dir).events()).drop(
        "first_event_day"
    )


def label_event_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every utilization row by whether an unscheduled event starts within seven days."""
    return FleetDataset(spark, data_dir).labelled_usage()


def labels_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the positive label rate for horizons from 1 to 30 days."""
    fleet = FleetDataset(spark, data_dir)
    return labels.compute_class_balance_by_horizon(fleet.raw_usage(), fleet.events())


def labels_by_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positive aircraft-days for every subsystem, not just the monitored one."""
    fleet = FleetDataset(spark, data_dir)
    unscheduled = events.select_unscheduled_events(
        fleet.table(MAINTENANCE), subsystem=None
    )
    return labels.build_subsystem_labels(
        get_distinct_usage_days(fleet.table(UTILIZATION)), unscheduled
    )


def days_to_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to the next event for each aircraft-day and flag censored rows."""
    fleet = FleetDataset(spark, data_dir)
    return labels.compute_time_to_next_event(
        fleet.raw_usage(), fleet.table(MAINTENANCE)
    )


def usage_since_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's cumulative flight hours and cycles since its last event."""
    fleet = FleetDataset(spark, data_dir)
    timeline = history.with_usage_since_event(
        history.build_timeline(fleet.raw_usage(), fleet.events())
    )
    return history.select_usage_days(timeline, *history.SINCE_EVENT_COLUMNS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day usage, delay and mean sensor value for each aircraft-day."""
    fleet = FleetDataset(spark, data_dir)
    timeline = history.build_timeline(fleet.raw_usage(), readings=fleet.table(READINGS))
    return history.select_usage_days(
        history.with_rolling_week(timeline), *history.ROLLING_COLUMNS
    )


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize closely spaced events into episodes to identify recurring faults."""
    return events.group_episodes(FleetDataset(spark, data_dir).events())


def event_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subsystem's event-free survival probability by days since the last event."""
    fleet = FleetDataset(spark, data_dir)
    unscheduled = events.select_unscheduled_events(
        fleet.table(MAINTENANCE), subsystem=None
    )
    service_spans = reliability.compute_service_spans(
        fleet.table(REGISTER), REGISTER_DATE
    )
    return reliability.compute_survival_curves(
        reliability.compute_survival_intervals(unscheduled, service_spans)
    )


def event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each aircraft's unscheduled events per 1,000 flight hours, by month and overall."""
    fleet = FleetDataset(spark, data_dir)
    return events.compute_event_rates(fleet.raw_usage(), fleet.events())
