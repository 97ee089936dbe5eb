"""Test data skew: a key with a third of the rows must be split across tasks with correct results."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    rand,
    spark_partition_id,
    when,
)

from hangarcast.operators import feature_stats, feed, readings, recorders
from hangarcast.operators.hot_keys import (
    with_surrogate_key,
    with_running_totals,
    skew_aware_join,
)
from hangarcast.operators.matrix import assemble_training_matrix
from hangarcast.plans import quality_sql, sensors_sql, streams_sql
from hangarcast.plans.fleet import READINGS, FleetDataset
from hangarcast.runtime import create_literal_table
from tests.compare import assert_matches_sql, assert_same_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("task_rows", [20, 10_000])
def test_running_totals_match_python_reference(spark, task_rows):
    rng = random.Random(2)
    group_sizes = {"hot": 400, "warm": 21, "cool": 20, "single": 1}
    expected = []
    for group, size in group_sizes.items():
        amounts = [rng.randint(-5, 5) for _ in range(size)]
        sums = enumerate(zip(amounts, accumulate(amounts)))
        expected += [
            (group, i, amount, running_total, sum(amounts))
            for i, (amount, running_total) in sums
        ]
    rng.shuffle(expected)
    df = create_literal_table(
        spark, [row[:3] for row in expected], "g string, at int, amount int"
    )
    assert_same_rows(
        with_running_totals(df, ["g"], "at", ["amount"], task_rows), expected
    )


def test_running_totals_split_tied_values_across_partitions(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    df = spark.range(8000, numPartitions=8).selectExpr(
        "'hot' AS g", "1.0 AS value", "1 AS n"
    )
    ranked = with_running_totals(df, ["g"], "value", ["n"], task_rows=1000)
    assert sorted(row.n_so_far for row in ranked.collect()) == list(range(1, 8001))
    assert largest_task_share(ranked) <= 0.25


def test_surrogate_keys_are_unique_for_duplicates_and_independent_of_partitioning(
    spark,
):
    lines = spark.range(9000).select(greatest("id", lit(6000)).alias("line"))
    keyed = with_surrogate_key(lines, "row_id", task_rows=100)
    assert_same_rows(keyed.select("line"), lines)
    assert keyed.select("row_id").distinct().count() == 9000
    assert_same_rows(keyed, with_surrogate_key(lines.repartition(3), "row_id"))
    assert largest_task_share(keyed) < 0.25


def test_matrix_join_splits_skewed_aircraft_day_key(spark, configure):
    configure(
        {
            **NO_COALESCE_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    aircraft = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    usage = spark.range(60_000, numPartitions=8).select(
        aircraft.alias("aircraft_id"),
        lit(date(2016, 1, 1)).alias("day"),
        *(rand(seed).alias(name) for seed, name in enumerate(feature_stats.FEATURES)),
    )
    means = usage.groupBy("aircraft_id", "day").agg(
        avg("flight_hours").alias("sensor_avg")
    )
    events = usage.filter("aircraft_id = '0'").select(
        "aircraft_id", col("day").alias("event_day")
    )
    matrix = assemble_training_matrix(usage, means, events)
    assert matrix.count() == 60_000
    assert largest_task_share(matrix) < 0.1


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_results_match_sql_when_groups_exceed_task_row_limit(
    spark, odd_fleet, configure
):
    configure(NO_COALESCE_SETTINGS)
    fleet = FleetDataset(spark, odd_fleet)
    live_readings = fleet.table(READINGS)
    results = {
        sensors_sql.FLIGHT_SENSOR_SUMMARY: readings.summarize_flights(
            live_readings, task_rows=2
        ),
        streams_sql.STREAM_SENSOR_ALERTS: feed.find_runs_above_threshold(
            feed.compute_peak_values(live_readings), task_rows=4
        ),
        quality_sql.SHARED_REGISTRATIONS: recorders.find_overlapping_flights(
            live_readings, task_rows=9
        ),
        quality_sql.APPROX_FEATURE_BINS: feature_stats.compute_quantile_bins(
            fleet.lines(), task_rows=9
        ),
        quality_sql.FEATURE_DRIFT: feature_stats.compute_monthly_drift(
            fleet.usage(), fleet.lines(), 9
        ),
    }
    for statement, result in results.items():
        assert_matches_sql(result, odd_fleet, statement)
