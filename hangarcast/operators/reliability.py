"""Survival analysis of the time between unscheduled events for each subsystem."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lead,
    least,
    product,
)

from hangarcast.functions.times import as_date, date_literal
from hangarcast.operators.columns import require_columns


def compute_service_spans(register: DataFrame, as_of: date | str) -> DataFrame:
    """Return each aircraft's first entry and last exit dates, using ``as_of`` for null or later exits."""
    require_columns(
        register, ["aircraft_id", "entered_on", "left_on"], "fleet register"
    )
    return register.groupBy("aircraft_id").agg(
        F.min("entered_on").alias("entered_on"),
        F.max(least("left_on", date_literal(as_date(as_of)))).alias("left_on"),
    )


def compute_survival_intervals(
    events: DataFrame, service_spans: DataFrame
) -> DataFrame:
    """Compute the ``days`` from each in-service event day to the next, per aircraft and subsystem.

    With no next event, the interval is right-censored at the end of service and ``failed`` is false.
    """
    # Deduplicate to one row per day first, so the date range bounds each window partition.
    event_days = events.select("aircraft_id", "subsystem", "event_day").distinct()
    in_service = col("event_day").between(col("entered_on"), col("left_on"))
    event_window = Window.partitionBy("aircraft_id", "subsystem").orderBy("event_day")
    next_event_day = lead("event_day").over(event_window)
    days = datediff(coalesce(next_event_day, "left_on"), "event_day").alias("days")
    intervals = event_days.join(service_spans, "aircraft_id").filter(in_service)
    return intervals.select(
        *event_days.columns, days, next_event_day.isNotNull().alias("failed")
    )


def compute_survival_curves(intervals: DataFrame) -> DataFrame:
    """Compute each subsystem's Kaplan-Meier survival probability at every observed duration."""
    by_duration = intervals.groupBy("subsystem", "days").agg(
        count_if("failed").alias("failed"), count_if(~col("failed")).alias("censored")
    )
    window = Window.partitionBy("subsystem")
    at_risk = F.sum(col("failed") + col("censored")).over(window.orderBy(desc("days")))
    survival = product(1 - col("failed") / col("at_risk")).over(window.orderBy("days"))
    counts = by_duration.select(
        "subsystem", "days", at_risk.alias("at_risk"), "failed", "censored"
    )
    return counts.withColumn("survival", survival)
