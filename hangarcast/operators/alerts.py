"""Derive maintenance alerts, risk rankings and work orders from scored utilization rows.

``scored_df`` has one row per scored utilization row, with its ``risk`` and ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY, HORIZON_DAYS
from hangarcast.functions.folds import scan_array
from hangarcast.functions.numbers import sum_or_zero
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.operators.labels import expand_horizon


def scored_days(scored_df: DataFrame) -> DataFrame:
    """Aggregate each aircraft-day to ``scored_rows``, maximum ``risk`` and a ``warned`` flag."""
    return scored_df.groupBy(*AIRCRAFT_DAY_KEY).agg(
        count("prediction").alias("scored_rows"),
        F.max("risk").alias("risk"),
        bool_or(col("prediction") == 1).alias("warned"),
    )


def count_daily_alerts(scored_df: DataFrame, sensor_days: DataFrame) -> DataFrame:
    """Count active, scored and flagged aircraft per day.

    Here ``scored_df`` also includes rows with a null prediction. Predictions are counted only for
    the distinct aircraft-days in ``sensor_days``.
    """
    measured_days = sensor_days.select(*AIRCRAFT_DAY_KEY, lit(True).alias("measured"))
    is_scored = col("measured") & (col("scored_rows") > 0)
    return (
        scored_days(scored_df)
        .join(measured_days, list(AIRCRAFT_DAY_KEY), "left")
        .groupBy("day")
        .agg(
            count("*").alias("active_aircraft"),
            sum_or_zero(when(is_scored, col("scored_rows"))).alias("scored_rows"),
            count_if(is_scored).alias("scored_aircraft"),
            count_if(is_scored & col("warned")).alias("flagged_aircraft"),
        )
        .withColumn(
            "unscored_aircraft", col("active_aircraft") - col("scored_aircraft")
        )
    )


def get_top_risk_aircraft(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` highest-risk aircraft. Spark pushes the limit below the shuffle."""
    rank_window = Window.partitionBy("day").orderBy(desc("risk"), "aircraft_id")
    return (
        scored_days(scored_df)
        .select(
            "day",
            row_number().over(rank_window).alias("position"),
            "aircraft_id",
            "risk",
        )
        .filter(col("position") <= top_n)
    )


def generate_work_orders(
    scored_df: DataFrame, coverage_days: int = HORIZON_DAYS
) -> DataFrame:
    """Open a work order on each warning day not covered by the aircraft's previous order.

    Each order's start date depends on the previous one, so an aircraft's distinct warning days are
    collected into an array and scanned in order. The array holds at most one entry per calendar day.
    """

    def get_order_start(previous_start: Column, day: Column) -> Column:
        return when(
            datediff(day, previous_start) < coverage_days, previous_start
        ).otherwise(day)

    warning_days = (
        scored_df.filter(col("prediction") == 1).select(*AIRCRAFT_DAY_KEY).distinct()
    )
    order_starts = scan_array(col("days"), get_order_start, "date")
    order_no = row_number().over(Window.partitionBy("aircraft_id").orderBy("day"))
    return (
        warning_days.groupBy("aircraft_id")
        .agg(sort_array(collect_list("day")).alias("days"))
        .select("aircraft_id", explode(order_starts).alias("day"))
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(count("*").cast("int").alias("warned_days"))
        .select(*AIRCRAFT_DAY_KEY, order_no.alias("order_no"), "warned_days")
    )


def compute_warning_lead_times(
    scored_df: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count scored and warning days before each event and compute the first warning's lead time."""
    event_keys = ["aircraft_id", "event_day"]
    first_warning_day = F.min(when(col("warned"), col("day")))
    lead_times = (
        expand_horizon(events.select(*event_keys).distinct(), horizon_days)
        .join(scored_days(scored_df), list(AIRCRAFT_DAY_KEY))
        .groupBy(*event_keys)
        .agg(
            count("*").cast("int").alias("scored_days"),
            count_if("warned").cast("int").alias("warned_days"),
            datediff("event_day", first_warning_day).alias("lead_days"),
        )
    )
    return (
        skew_aware_join(events, lead_times, event_keys, "left")
        .select("event_id", *event_keys, "scored_days", "warned_days", "lead_days")
        .fillna(0, ["scored_days", "warned_days"])
    )
