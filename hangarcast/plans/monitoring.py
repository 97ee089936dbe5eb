"""Plans for evaluating, monitoring and alerting on the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.defaults import SCORING_START
from hangarcast.functions.times import DateRange, month_start
from hangarcast.learning import diagnostics
from hangarcast.learning.metrics import confusion_counts, with_metrics
from hangarcast.operators import alerts, precedents
from hangarcast.operators.sensor_files import (
    filter_files_by_period,
    get_days_with_readings,
)
from hangarcast.operators.utilization import filter_complete_rows, since
from hangarcast.plans.fleet import FILES, FleetDataset


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy, error, recall and precision on the labelled matrix."""
    fleet = FleetDataset(spark, data_dir)
    counts = confusion_counts(fleet.tree().predict(fleet.lines()))
    return with_metrics(
        counts,
        "accuracy",
        "test_error",
        "weighted_recall",
        "positive_recall",
        "positive_precision",
    )


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved model against observed events and report metrics by month."""
    fleet = FleetDataset(spark, data_dir)
    predictions = fleet.tree().predict(filter_complete_rows(fleet.labelled_usage()))
    counts = confusion_counts(predictions, month_start("day").alias("month"))
    return with_metrics(counts, "accuracy", "positive_recall", "positive_precision")


def leaf_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaf's predicted risk with the observed event rate."""
    fleet = FleetDataset(spark, data_dir)
    return diagnostics.compute_calibration(
        filter_complete_rows(fleet.labelled_usage()), fleet.tree()
    )


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, false positive rate and precision at each alert threshold."""
    fleet = FleetDataset(spark, data_dir)
    return diagnostics.compute_threshold_curve(fleet.lines(), fleet.tree())


def rank_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by permutation importance (drop in accuracy)."""
    fleet = FleetDataset(spark, data_dir)
    return diagnostics.compute_permutation_importance(fleet.lines(), fleet.tree())


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision path and feature contributions for each recent prediction."""
    fleet = FleetDataset(spark, data_dir)
    return diagnostics.explain(
        since(filter_complete_rows(fleet.usage()), SCORING_START), fleet.tree()
    )


def find_similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recent aircraft-day's five nearest historical neighbours and their labels."""
    return precedents.find_nearest_neighbours(
        FleetDataset(spark, data_dir).matrix(), SCORING_START
    )


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, flagged and unscored aircraft per day in the scoring period."""
    fleet = FleetDataset(spark, data_dir)
    scored = fleet.tree().score(since(fleet.usage(), SCORING_START))
    recent_files = filter_files_by_period(fleet.table(FILES), DateRange(SCORING_START))
    return alerts.count_daily_alerts(scored, get_days_with_readings(recent_files))


def top_risk_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recent day's five aircraft most at risk, as the inspection worklist."""
    return alerts.get_top_risk_aircraft(
        since(FleetDataset(spark, data_dir).scored_usage(), SCORING_START)
    )


def alerts_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate work orders from daily alerts, at most one per aircraft in any seven-day window."""
    return alerts.generate_work_orders(FleetDataset(spark, data_dir).scored_usage())


def event_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the saved model predicted each event, and the lead time in days."""
    fleet = FleetDataset(spark, data_dir)
    return alerts.compute_warning_lead_times(fleet.scored_usage(), fleet.events())
