"""Maintenance log transforms: event filtering, episode grouping and event rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    datediff,
    desc,
    explode,
    lag,
    lit,
    min_by,
    when,
)

from hangarcast.defaults import HORIZON_DAYS, UNSCHEDULED_KINDS, TARGET_SUBSYSTEM
from hangarcast.functions.numbers import all_not_null, sum_or_zero
from hangarcast.functions.times import month_start, format_month
from hangarcast.operators.columns import require_columns

LOG_COLUMNS = ("aircraftregistration", "starttime", "subsystem", "kind")


def normalize_events(log: DataFrame) -> DataFrame:
    """Standardize the log's column names and derive ``event_day`` from the start time."""
    require_columns(log, LOG_COLUMNS, "maintenance log")
    renamed = log.withColumnsRenamed(
        {"aircraftregistration": "aircraft_id", "starttime": "start_time"}
    )
    start_time = col("start_time").try_cast("timestamp_ntz")
    return renamed.withColumns(
        {"start_time": start_time, "event_day": start_time.cast("date")}
    )


def select_unscheduled_events(
    log: DataFrame,
    subsystem: str | None = TARGET_SUBSYSTEM,
    kinds: Sequence[str] = UNSCHEDULED_KINDS,
) -> DataFrame:
    """Return events that exactly match ``kinds`` and ``subsystem`` (any subsystem if None)."""
    require_columns(log, LOG_COLUMNS, "maintenance log")
    predicate = all_not_null(LOG_COLUMNS) & _matches_exactly("kind", kinds)
    if subsystem is not None:
        predicate &= _matches_exactly("subsystem", [subsystem])
    return normalize_events(log.filter(predicate))


def _matches_exactly(col_name: str, values: Sequence[str]) -> Column:
    # Spark pushes isin down to the source, but a database may ignore case or trailing spaces.
    # array_contains cannot be pushed down, so Spark rechecks the returned rows itself.
    column = col(col_name)
    return column.isin(*values) & array_contains(
        lit(list(values)), column.cast("string")
    )


def log_end(log: DataFrame) -> DataFrame:
    """Return one row with the latest event date, which marks the end of the log's coverage."""
    return normalize_events(log).agg(F.max("event_day").alias("log_end"))


def get_top_failing_subsystems(events: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` subsystems by event count."""
    by_subsystem = events.groupBy("subsystem").agg(count("*").alias("events"))
    return by_subsystem.orderBy(desc("events"), "subsystem").limit(top_n)


def group_episodes(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Group each aircraft's consecutive events with overlapping horizons into episodes."""
    daily_counts = events.groupBy("aircraft_id", "event_day").agg(
        count("*").alias("events")
    )
    window = Window.partitionBy("aircraft_id").orderBy("event_day")
    gap = datediff("event_day", lag("event_day").over(window))
    is_episode_start = col("gap").isNull() | (col("gap") >= horizon_days)
    return (
        daily_counts.withColumn("gap", gap)
        .withColumn(
            "first_day", F.max(when(is_episode_start, col("event_day"))).over(window)
        )
        .groupBy("aircraft_id", "first_day")
        .agg(
            F.max("event_day").alias("last_day"),
            F.sum("events").alias("events"),
            count("*").alias("event_days"),
            min_by("gap", "event_day").alias("days_since_previous"),
        )
    )


def compute_event_rates(usage: DataFrame, events: DataFrame) -> DataFrame:
    """Compute events per 1,000 unrounded flight hours by aircraft, monthly and overall."""
    usage_rows = usage.select(
        "aircraft_id", month_start("day").alias("month"), "flight_hours"
    )
    event_rows = events.select(
        "aircraft_id", month_start("event_day").alias("month"), "event_day"
    )
    monthly = (
        usage_rows.unionByName(event_rows, allowMissingColumns=True)
        .groupBy("aircraft_id", "month")
        .agg(
            F.sum("flight_hours").alias("flight_hours"),
            count("event_day").alias("events"),
        )
    )
    periods = explode(array(format_month(col("month")), lit("all")))
    hours = col("flight_hours").cast("double")
    return (
        monthly.withColumn("period", periods)
        .groupBy("aircraft_id", "period")
        .agg(
            sum_or_zero("flight_hours").cast("decimal(18,3)").alias("flight_hours"),
            F.sum("events").alias("events"),
        )
        .withColumn(
            "events_per_1000_hours", when(hours > 0, col("events") * 1000 / hours)
        )
    )
