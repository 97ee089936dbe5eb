"""Aggregations of the live sensor feed whose results do not depend on batch boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.times import minutes
from hangarcast.operators.daily_means import is_valid_reading
from hangarcast.operators.hot_keys import (
    TASK_ROWS,
    with_running_totals,
    skew_aware_join,
)

READING_KEY = ("flight_id", "ts")
AIRCRAFT_HOUR = ("aircraft_id", "window_start")

SESSION_GAP_MINUTES = 30
ALERT_THRESHOLD = 60.0
MIN_ALERT_READINGS = 3


def is_complete_reading() -> Column:
    """Return a predicate for valid readings with every field the clean table requires."""
    return is_valid_reading(*READING_KEY, *AIRCRAFT_DAY_KEY)


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by flight and timestamp, keeping the earliest received."""
    earliest = F.min(struct("received_at", "value", *AIRCRAFT_DAY_KEY)).alias("first")
    # This is a sort aggregate. Timestamps compare faster than flight ids, which share prefixes.
    return (
        readings.groupBy("ts", "flight_id")
        .agg(earliest)
        .select(*READING_KEY, "first.*")
    )


def to_hourly_partials(readings: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Convert each valid reading to a partial aggregate for its aircraft and clock hour."""
    is_late = col("received_at") > col("ts") + minutes(late_minutes)
    return readings.filter(is_valid_reading("aircraft_id", "ts")).select(
        "aircraft_id",
        F.window("ts", "1 hour")["start"].alias("window_start"),
        lit(1).alias("readings"),
        col("value").alias("total"),
        col("value").alias("max_value"),
        is_late.cast("int").alias("late_readings"),
    )


def add_hourly_parts(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates, or previously merged ones, into one row per aircraft and hour."""
    return parts.groupBy(*AIRCRAFT_HOUR).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.max("max_value").alias("max_value"),
        F.sum("late_readings").alias("late_readings"),
    )


def compute_activity_spans(
    readings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate readings to one span per aircraft and tumbling window of ``gap_minutes``.

    A session break cannot fit inside one window. The number of spans per aircraft is bounded by
    the time range, even when many recorders report under the same registration at once.
    """
    return (
        readings.filter(is_valid_reading("aircraft_id", "ts"))
        .groupBy("aircraft_id", F.window("ts", f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
            F.sum("value").alias("total"),
        )
        .drop("window")
    )


def merge_spans(spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge each aircraft's spans or existing sessions that overlap or lie within the gap."""
    window = Window.partitionBy("aircraft_id").orderBy("first_ts")
    max_prior_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break", col("first_ts") > max_prior_end + minutes(gap_minutes)
        )
        .withColumn("session", count_if("after_break").over(window))
        .groupBy("aircraft_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
        )
        .drop("session")
    )


def compute_peak_values(readings: DataFrame) -> DataFrame:
    """Return the maximum finite ``value`` per flight and timestamp."""
    valid_readings = readings.filter(is_valid_reading(*READING_KEY))
    return valid_readings.groupBy(*READING_KEY).agg(F.max("value").alias("value"))


def find_candidate_flights(
    readings: DataFrame, threshold: float, min_readings: int
) -> DataFrame:
    """Return total reading counts for flights with enough values above ``threshold`` to alert."""
    high_count = count_if(col("value") > threshold).alias("highs")
    flights = readings.groupBy("flight_id").agg(
        count("*").alias("readings"), high_count
    )
    return flights.filter(col("highs") >= min_readings).drop("highs")


def filter_candidate_readings(readings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter readings to the flights in ``candidates``, which must have one row per flight."""
    # Use an inner join: Spark would repeat a semi join for each branch of a union of readings.
    return skew_aware_join(readings, candidates.select("flight_id"), ["flight_id"])


def find_runs_above_threshold(
    peaks: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    min_readings: int = MIN_ALERT_READINGS,
    task_rows: int | None = TASK_ROWS,
) -> DataFrame:
    """Find each flight's runs of at least ``min_readings`` consecutive values above ``threshold``.

    The running count of low values is constant within a run, so it serves as the run id.
    """
    flagged = peaks.withColumn("lows", (col("value") <= threshold).cast("int"))
    return (
        with_running_totals(flagged, ["flight_id"], "ts", ["lows"], task_rows)
        .filter(col("lows") == 0)
        .groupBy("flight_id", "lows_so_far")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
            F.max("value").alias("peak"),
        )
        .filter(col("readings") >= min_readings)
        .drop("lows_so_far")
    )
