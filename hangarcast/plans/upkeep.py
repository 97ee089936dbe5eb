"""Incremental table updates: an initial load up to a cutoff, followed by later arrivals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hangarcast.defaults import SCORING_START
from hangarcast.jobs import incremental, ingest
from hangarcast.operators.utilization import get_distinct_usage_days
from hangarcast.plans.fleet import FILES, STORED_MEANS, UTILIZATION, FleetDataset
from hangarcast.runtime import scratch_folder
from hangarcast.sources import kept

FIRST_LOAD_ENDS = SCORING_START
BACKFILL_FROM = date(2016, 6, 1)
BACKFILL_UNTIL = date(2016, 8, 31)


def merge_late_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving files into the stored daily means and report the changes."""
    initial_df, incremental_df = _split_initial_and_incremental(
        FleetDataset(spark, data_dir).table(FILES), "arrived_at"
    )
    table = kept.totals(spark, scratch_folder(spark, "totals"))
    incremental.merge_sensor_files(table, initial_df)
    before_df = table.read()
    incremental.merge_sensor_files(table, incremental_df)
    return incremental.describe_changes(before_df, table.read())


def backfill_stored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored sensor means for June to August 2016, leaving other days unchanged."""
    fleet = FleetDataset(spark, data_dir)
    return ingest.backfill(
        spark,
        stored=fleet.source(STORED_MEANS),
        files=fleet.source(FILES),
        first_day=BACKFILL_FROM,
        last_day=BACKFILL_UNTIL,
        store=scratch_folder(spark, "store"),
    )


def upsert_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert duplicate and restated warehouse rows, keeping the latest per aircraft and day."""
    table = kept.utilization(spark, scratch_folder(spark, "usage"))
    for batch_df in _split_initial_and_incremental(
        FleetDataset(spark, data_dir).table(UTILIZATION), "loaded_at"
    ):
        incremental.merge_utilization(table, batch_df)
    return table.read()


def relabel_after_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored labels for late-arriving events and return the corrections."""
    fleet = FleetDataset(spark, data_dir)
    known_events_df, late_events_df = _split_initial_and_incremental(
        fleet.events(), "logged_at"
    )
    days_df = get_distinct_usage_days(fleet.table(UTILIZATION)).filter(
        col("day") < FIRST_LOAD_ENDS
    )
    table = kept.open_labels_table(spark, scratch_folder(spark, "labels"))
    incremental.append_labels(table, days_df, known_events_df)
    return incremental.correct_labels(table, late_events_df)


def _split_initial_and_incremental(
    df: DataFrame, arrival_col: str
) -> tuple[DataFrame, DataFrame]:
    is_initial = col(arrival_col) < lit(FIRST_LOAD_ENDS).cast("timestamp_ntz")
    return df.filter(is_initial), df.filter(~is_initial)
