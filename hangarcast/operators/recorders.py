"""Detect recorder faults that produce plausible values and silently distort the daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from hangarcast.operators.daily_means import is_valid_reading
from hangarcast.operators.feed import READING_KEY, compute_peak_values
from hangarcast.operators.hot_keys import (
    TASK_ROWS,
    with_running_totals,
    skew_aware_join,
)
from hangarcast.runtime import materialize


def find_overlapping_flights(
    readings: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Find days on which a flight started while another was still reporting the same registration.

    This happens when recorders are left with a default registration, which mixes several
    aircraft into one mean. A sweep line avoids pairwise comparison: each flight increments a
    running count when it starts and decrements it after its last reading.
    """
    flight_spans = (
        readings.filter(is_valid_reading("aircraft_id", "ts"))
        .groupBy("aircraft_id", "flight_id")
        .agg(array(F.min("ts"), F.max("ts")).alias("ends"))
    )
    endpoint_counts = materialize(
        flight_spans.select("aircraft_id", posexplode("ends").alias("end", "ts"))
        .groupBy("aircraft_id", "ts")
        .agg(
            count_if(col("end") == 0).alias("begun"),
            count_if(col("end") == 1).alias("ended"),
        )
    )
    active_flights = col("begun_so_far") - (col("ended_so_far") - col("ended"))
    return (
        with_running_totals(
            endpoint_counts, ["aircraft_id"], "ts", ["begun", "ended"], task_rows
        )
        .filter(col("begun") > 0)
        .groupBy("aircraft_id", col("ts").cast("date").alias("day"))
        .agg(
            F.sum("begun").alias("flights"), F.max(active_flights).alias("most_at_once")
        )
        .filter(col("most_at_once") > 1)
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 4, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Find runs of consecutive identical sensor values within each flight.

    Only flights in which a value occurs at least ``min_readings`` times are sorted. Runs are found
    with the gaps-and-islands technique: the difference between a reading's row number per flight
    and its row number per flight and value is constant within a run.
    """
    valid_readings = readings.filter(is_valid_reading(*READING_KEY))
    repeated = (
        valid_readings.groupBy("flight_id", "value")
        .count()
        .filter(col("count") >= min_readings)
    )
    candidates = skew_aware_join(
        valid_readings, repeated.select("flight_id"), ["flight_id"], "left_semi"
    )

    def with_row_number(
        df: DataFrame, partition_cols: list[str], counter_col: str
    ) -> DataFrame:
        with_counter = materialize(df).withColumn(counter_col, lit(1))
        return with_running_totals(
            with_counter, partition_cols, "ts", [counter_col], task_rows
        )

    ranked_by_flight = with_row_number(
        compute_peak_values(candidates), ["flight_id"], "all"
    )
    run_id = (col("all_so_far") - col("equal_so_far")).alias("run")
    return (
        with_row_number(ranked_by_flight, ["flight_id", "value"], "equal")
        .groupBy("flight_id", "value", run_id)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .select("flight_id", "first_ts", "last_ts", "readings", "value")
    )
