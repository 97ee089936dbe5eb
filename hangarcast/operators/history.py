"""Lookback and lookahead window calculations for each aircraft-day.

All sources are first reduced to a *timeline* with one row per aircraft-day. That aggregation
runs before the shuffle, so window partitions hold at most one row per day even for a skewed
aircraft with a third of the data. The ``with_`` transforms share one additional shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, lit

from hangarcast.defaults import AIRCRAFT_DAY_KEY, FEATURES
from hangarcast.functions.numbers import safe_divide, sum_or_zero
from hangarcast.functions.times import trailing_days_window
from hangarcast.operators.daily_means import is_valid_reading

ROLLING_COLUMNS = ("days_7d", "hours_7d", "cycles_7d", "delay_7d", "sensor_avg_7d")
SINCE_EVENT_COLUMNS = ("last_event_day", "hours_since", "cycles_since")
NEXT_EVENT_COLUMNS = ("next_event_day", "days_to_event")

_HOURS_TYPE = "decimal(18,3)"
_TENTHS_TYPE = "decimal(18,1)"


def build_timeline(
    usage: DataFrame, events: DataFrame | None = None, readings: DataFrame | None = None
) -> DataFrame:
    """Union the inputs and aggregate them to one row per aircraft-day.

    Each row has the ``usage_rows`` count and the summed usage measures, ``event_day`` if an
    event started that day, and the sensor reading count (``readings``) and sum (``total``).
    """
    combined = usage.select(*AIRCRAFT_DAY_KEY, *FEATURES, lit(True).alias("flown"))
    aggregations = [
        count("flown").alias("usage_rows"),
        *(sum_or_zero(f).alias(f) for f in FEATURES),
    ]
    if events is not None:
        event_days = events.select(
            "aircraft_id", col("event_day").alias("day"), "event_day"
        )
        combined = combined.unionByName(event_days, allowMissingColumns=True)
        aggregations += [F.max("event_day").alias("event_day")]
    if readings is not None:
        valid_readings = readings.filter(is_valid_reading(*AIRCRAFT_DAY_KEY)).select(
            *AIRCRAFT_DAY_KEY, "value"
        )
        combined = combined.unionByName(valid_readings, allowMissingColumns=True)
        aggregations += [
            count("value").alias("readings"),
            F.sum("value").alias("total"),
        ]
    return combined.groupBy(*AIRCRAFT_DAY_KEY).agg(*aggregations)


def select_usage_days(days: DataFrame, *columns: str) -> DataFrame:
    """Select the key and the given columns for timeline days that have a utilization row."""
    return days.filter(col("usage_rows") > 0).select(*AIRCRAFT_DAY_KEY, *columns)


def with_rolling_week(days: DataFrame) -> DataFrame:
    """Add usage totals and the pooled sensor mean over the seven calendar days ending on each day."""
    week_window = trailing_days_window(-6, 0)
    sums = {
        name: F.sum(name).over(week_window) for name in (*FEATURES, "total", "readings")
    }
    return days.withColumns(
        {
            "days_7d": count_if(col("usage_rows") > 0).over(week_window).cast("int"),
            "hours_7d": sums["flight_hours"].cast(_HOURS_TYPE),
            "cycles_7d": sums["flight_cycles"].cast(_TENTHS_TYPE),
            "delay_7d": sums["delayed_minutes"].cast(_TENTHS_TYPE),
            "sensor_avg_7d": safe_divide(sums["total"], sums["readings"]),
        }
    )


def with_usage_since_event(days: DataFrame) -> DataFrame:
    """Add the last event date before each day and cumulative usage since, including the current day."""
    preceding_window = trailing_days_window(Window.unboundedPreceding, -1)
    since_event_window = Window.partitionBy("aircraft_id", "last_event_day").orderBy(
        "day"
    )
    return days.withColumn(
        "last_event_day", F.max("event_day").over(preceding_window)
    ).withColumns(
        {
            "hours_since": F.sum("flight_hours")
            .over(since_event_window)
            .cast(_HOURS_TYPE),
            "cycles_since": F.sum("flight_cycles")
            .over(since_event_window)
            .cast(_TENTHS_TYPE),
        }
    )


def with_next_event(days: DataFrame) -> DataFrame:
    """Add the first event date on or after each day (unbounded lookahead) and the days until it."""
    lookahead_window = Window.partitionBy("aircraft_id").orderBy(desc("day"))
    days_with_next_event = days.withColumn(
        "next_event_day", F.min("event_day").over(lookahead_window)
    )
    return days_with_next_event.withColumn(
        "days_to_event", datediff("next_event_day", "day")
    )
