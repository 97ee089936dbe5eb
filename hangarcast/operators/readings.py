"""Flight-, aircraft- and fleet-level statistics for the live sensor feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    regr_slope,
    stddev_pop,
    stddev_samp,
    when,
    window,
    xxhash64,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.numbers import all_not_null
from hangarcast.functions.times import (
    clock_micros,
    month_start,
    format_month,
    count_intervals_between,
)
from hangarcast.operators.daily_means import is_valid_reading
from hangarcast.operators.hot_keys import TASK_ROWS, with_running_totals

HOUR_MICROS = 3_600_000_000
SLOTS_PER_BLOCK = 6

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# HyperLogLog sketches use 2^14 registers, giving a standard error of 0.8%.
SKETCH_BITS = 14


def detect_gaps(readings: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Find gaps of two or more steps between consecutive valid readings of a flight.

    A gap cannot fit inside a two-step slot, so only each slot's min and max timestamps are needed.
    These are pre-aggregated into blocks of slots before the shuffle. Each flight's window partition
    then has one row per block and scales with flight duration rather than reading count.
    """
    slot_minutes, ts = 2 * step_minutes, col("ts")
    block_start = window(ts, f"{SLOTS_PER_BLOCK * slot_minutes} minutes")["start"]
    slot_timestamps = [when(col("slot") == slot, ts) for slot in range(SLOTS_PER_BLOCK)]
    blocks = (
        readings.filter(is_valid_reading("ts"))
        .withColumn("block", block_start)
        .withColumn("slot", count_intervals_between(col("block"), ts, slot_minutes))
        .groupBy("flight_id", "block")
        .agg(
            array_compact(array(*map(F.min, slot_timestamps))).alias("firsts"),
            array_compact(array(*map(F.max, slot_timestamps))).alias("lasts"),
        )
    )
    prev_last_ts = lag(array_max("lasts")).over(
        Window.partitionBy("flight_id").orderBy("block")
    )
    start, end = col("gap_start"), col("gap_end")
    return (
        blocks.withColumn("gap_start", array_prepend("lasts", prev_last_ts))
        .select("flight_id", inline(arrays_zip(start, col("firsts").alias("gap_end"))))
        .withColumn(
            "missing_readings", count_intervals_between(start, end, step_minutes) - 1
        )
        .filter(col("missing_readings") > 0)
    )


def summarize_flights(readings: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Compute summary statistics and a linear trend for each flight's timestamped readings.

    The exact median is computed by rank, because Spark's ``median`` would buffer all of a flight's
    values in a single task's memory.
    """
    valid_readings = readings.filter(is_valid_reading("ts")).select(
        "flight_id",
        "value",
        clock_micros(col("ts")).alias("micros"),
        lit(1).alias("rows"),
    )
    ranked = with_running_totals(
        valid_readings, ["flight_id"], "value", ["rows", "micros"], task_rows
    )
    is_median_row = (2 * col("rows_so_far") - col("rows_total")).between(0, 2)
    # Centre timestamps on the flight's mean to avoid losing precision in the slope.
    hours = (col("micros") - col("micros_total") / col("rows_total")) / HOUR_MICROS
    slope = when(F.min("micros") < F.max("micros"), regr_slope("value", hours))
    return ranked.groupBy("flight_id").agg(
        count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        avg(when(is_median_row, col("value"))).alias("median_value"),
        stddev_samp("value").alias("stddev_value"),
        slope.alias("slope_per_hour"),
    )


def compute_flight_profiles(readings: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each flight's values."""
    return (
        readings.filter(is_valid_reading())
        .groupBy("flight_id")
        .agg(
            avg("value").alias("mean_value"), stddev_pop("value").alias("stddev_value")
        )
    )


def estimate_aircraft_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles per aircraft, using sketches built before the shuffle."""
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        readings.filter(is_valid_reading("aircraft_id"))
        .groupBy("aircraft_id")
        .agg(count("*").alias("readings"), estimates.alias("estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select("aircraft_id", "readings", inline(arrays_zip("percent", "estimate")))
        .select("aircraft_id", "percent", "readings", "estimate")
    )


def estimate_fleet_activity(readings: DataFrame) -> DataFrame:
    """Estimate distinct aircraft, aircraft-days and flights per month and across ``all`` months.

    Overall counts come from merging the monthly HyperLogLog sketches, so the feed is scanned once.
    """
    distinct_keys = {
        "aircraft": ["aircraft_id"],
        "aircraft_days": AIRCRAFT_DAY_KEY,
        "flights": ["flight_id"],
    }
    monthly_sketches = (
        readings.filter(all_not_null(AIRCRAFT_DAY_KEY))
        .groupBy(month_start("day").alias("month"))
        .agg(
            count("*").alias("readings"),
            *(
                hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    periods = explode(array(format_month(col("month")), lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )
