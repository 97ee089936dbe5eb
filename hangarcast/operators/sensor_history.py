"""Combine sensor files, the live feed and stored means into a forward-filled daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    isnotnull,
    last,
    lit,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.numbers import safe_divide, sum_or_zero
from hangarcast.operators.daily_means import is_valid_reading


def build_daily_history(
    file_totals: DataFrame,
    readings: DataFrame,
    stored_means: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Compute ``sensor_avg`` for every aircraft-day that has sensor data or a ``usage`` row.

    ``origin`` records the source, in order of precedence: ``measured`` (pooled over files and live
    readings), ``stored``, ``carried`` (forward-filled from the aircraft's last known mean, which is
    ``age_days`` old), or ``none``. Later days never affect a row. All sources are unioned and
    aggregated once, so the date range bounds each aircraft's window partition.
    """
    live_readings = readings.filter(is_valid_reading(*AIRCRAFT_DAY_KEY))
    combined = usage.select(*AIRCRAFT_DAY_KEY)
    for source in (
        file_totals.select(
            *AIRCRAFT_DAY_KEY, "total", col("readings").alias("file_readings")
        ),
        live_readings.select(
            *AIRCRAFT_DAY_KEY,
            col("value").alias("total"),
            lit(1).alias("live_readings"),
        ),
        stored_means.select(*AIRCRAFT_DAY_KEY, "sensor_avg"),
    ):
        combined = combined.unionByName(source, allowMissingColumns=True)
    count_cols = ["file_readings", "live_readings"]
    daily_stats = combined.groupBy(*AIRCRAFT_DAY_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in count_cols),
        safe_divide(F.sum("total"), sum(map(sum_or_zero, count_cols))).alias(
            "measured"
        ),
        avg("sensor_avg").alias("stored"),
    )

    daily_mean = coalesce("measured", "stored")
    window = Window.partitionBy("aircraft_id").orderBy("day")
    last_mean_day = F.max(when(daily_mean.isNotNull(), col("day"))).over(window)
    origin = (
        when(isnotnull("measured"), "measured")
        .when(isnotnull("stored"), "stored")
        .when(last_mean_day.isNotNull(), "carried")
        .otherwise("none")
    )
    return daily_stats.select(
        *AIRCRAFT_DAY_KEY,
        last(daily_mean, ignorenulls=True).over(window).alias("sensor_avg"),
        origin.alias("origin"),
        datediff("day", last_mean_day).alias("age_days"),
        *count_cols,
    )
