"""Trend and anomaly analysis of daily sensor means, which must have one row per aircraft-day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.folds import scan_array
from hangarcast.functions.times import trailing_days_window
from hangarcast.operators.labels import expand_horizon

# A baseline with a lower standard deviation is treated as constant, so the z-score is undefined.
MIN_STDDEV = 1e-6


def compute_pre_event_profile(
    means: DataFrame, events: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Aggregate daily means by the number of days before an event date, across all events."""
    pre_event_days = expand_horizon(
        events.select("aircraft_id", "event_day").distinct(), horizon_days
    )
    return (
        pre_event_days.join(means, list(AIRCRAFT_DAY_KEY))
        .groupBy(datediff("event_day", "day").alias("days_before"))
        .agg(
            count("*").alias("pairs"),
            avg("sensor_avg").alias("sensor_avg"),
            F.min("sensor_avg").alias("lowest"),
            F.max("sensor_avg").alias("highest"),
        )
    )


def compute_anomaly_scores(means: DataFrame, baseline_days: int = 30) -> DataFrame:
    """Compute each daily mean's z-score against a rolling baseline of the aircraft's preceding days."""
    baseline_window = trailing_days_window(-baseline_days, -1)
    with_baseline = means.withColumns(
        {
            "baseline_days": count("sensor_avg").over(baseline_window).cast("int"),
            "baseline_avg": avg("sensor_avg").over(baseline_window),
            "deviation": stddev_samp("sensor_avg").over(baseline_window),
        }
    )
    stddev = col("deviation")
    residual = col("sensor_avg") - col("baseline_avg")
    z_score = when(stddev >= MIN_STDDEV, residual / stddev)
    return with_baseline.withColumn("z_score", z_score).drop("deviation")


def compute_smoothed_trend(
    means: DataFrame, alpha: float = 0.25, allowance: float = 1.0
) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) and a one-sided CUSUM per aircraft.

    The CUSUM, ``rise``, accumulates deviations from the previous EWMA, minus a daily ``allowance``.
    Each day depends on the previous result, so an aircraft's days are collected and scanned as
    one array, whose size is bounded by the date range.
    """

    def update_trend(state: Column, row: Column) -> Column:
        mean = row["sensor_avg"]
        smoothed = coalesce(alpha * mean + (1 - alpha) * state["smoothed"], mean)
        cusum = greatest(state["rise"] + mean - state["smoothed"] - allowance, lit(0.0))
        return struct(smoothed.alias("smoothed"), cusum.alias("rise"))

    trend = scan_array(
        col("days"), update_trend, "struct<smoothed double, rise double>"
    )
    return (
        means.groupBy("aircraft_id")
        .agg(sort_array(collect_list(struct("day", "sensor_avg"))).alias("days"))
        .select("aircraft_id", inline(arrays_zip("days", trend.alias("trend"))))
        .select("aircraft_id", "days.*", "trend.*")
    )
