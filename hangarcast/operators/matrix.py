"""Assemble the feature matrices for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hangarcast.defaults import AIRCRAFT_DAY_KEY, FEATURES_WITH_SENSOR, HORIZON_DAYS
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.operators.labels import (
    with_label_from_event_count,
    count_horizon_events,
    with_label,
)
from hangarcast.operators.utilization import filter_complete_rows

MATRIX_COLUMNS = (*AIRCRAFT_DAY_KEY, *FEATURES_WITH_SENSOR)


def with_sensor_mean(df: DataFrame, means: DataFrame) -> DataFrame:
    """Join aircraft-day rows to their sensor means, dropping days without a mean."""
    return skew_aware_join(df, means, AIRCRAFT_DAY_KEY)


def assemble_training_matrix(
    usage: DataFrame,
    means: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    one_mean_per_day: bool = False,
) -> DataFrame:
    """Return the features, sensor mean and label for every utilization row that has a mean.

    The means are labelled first, so utilization is joined only once. With ``one_mean_per_day``,
    the label join cannot have hot keys and needs no extra shuffle.
    """
    if one_mean_per_day:
        event_counts = count_horizon_events(events, horizon_days)
        labelled_means = with_label_from_event_count(
            means.join(event_counts, list(AIRCRAFT_DAY_KEY), "left")
        )
    else:
        labelled_means = with_label(means, events, horizon_days)
    return with_sensor_mean(usage, labelled_means).select(*MATRIX_COLUMNS, "label")


def assemble_scoring_matrix(usage: DataFrame, means: DataFrame) -> DataFrame:
    """Build the scoring matrix from utilization rows that have all features and a sensor mean."""
    return with_sensor_mean(filter_complete_rows(usage), means).select(*MATRIX_COLUMNS)
