"""Jobs that update a stored table incrementally, without a full rebuild.

Each load is atomic and idempotent, so an interrupted load can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from hangarcast.defaults import AIRCRAFT_DAY_KEY, HORIZON_DAYS
from hangarcast.functions.file_names import file_day
from hangarcast.functions.times import month_start
from hangarcast.jobs.output import QUARANTINE
from hangarcast.operators import sensor_files
from hangarcast.operators.labels import find_first_logged_events
from hangarcast.operators.pruning import DaySet
from hangarcast.operators.utilization import latest_rows, filter_null_key_rows
from hangarcast.runtime import cached, materialize
from hangarcast.sources.loaded_tables import KeyedTable

MERGED_FILES = "merged_files"
_MERGED_FILES_SCHEMA = "file_name string, day date, month date"


def merge_sensor_files(
    table: KeyedTable, files: DataFrame, load: str = "merge"
) -> None:
    """Merge sensor files into a ``kept.totals`` table, skipping file names already loaded.

    Pass the files that arrived since the last load. Any overlap is filtered out before parsing.
    """
    with cached(
        sensor_files.compute_file_stats(find_unmerged_files(table, files))
    ) as file_stats:
        merge_file_aggregates(table, file_stats, load)


def find_unmerged_files(table: KeyedTable, files: DataFrame) -> DataFrame:
    """Return the files whose names have not been recorded by any load of a ``kept.totals`` table."""
    if table.is_new():
        return files
    # The file name determines the day, so prune the file manifest to the incoming days.
    days = DaySet.of(files, file_day(col("file_name")))
    manifest = table.records(MERGED_FILES, _MERGED_FILES_SCHEMA).filter(
        days.has_month("month") | isnull("month")
    )
    return files.join(
        manifest.filter(days.has_day("day") | isnull("day")), "file_name", "left_anti"
    )


def merge_file_aggregates(table: KeyedTable, file_stats: DataFrame, load: str) -> None:
    """Merge per-file aggregates into a ``kept.totals`` table. The files must all be new.

    Totals, file names and errors are committed atomically, so no file is lost or double-counted.
    """
    manifest = file_stats.select("file_name", "day", month_start("day").alias("month"))
    records = {
        MERGED_FILES: manifest.hint("rebalance", "month").sortWithinPartitions(
            "month", "day"
        ),
        QUARANTINE: sensor_files.get_file_errors(file_stats),
    }
    table.merge(
        sensor_files.get_file_totals(file_stats), load, sensor_files.add_totals, records
    )


def describe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``kept.totals`` snapshots and return each current mean with its ``change`` type."""
    previous = before.select(*AIRCRAFT_DAY_KEY, col("readings").alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") < col("readings"), "updated")
        .otherwise("unchanged")
    )
    joined = sensor_files.with_mean(after).join(
        previous, list(AIRCRAFT_DAY_KEY), "left"
    )
    return joined.select(
        *AIRCRAFT_DAY_KEY, "readings", "sensor_avg", change_type.alias("change")
    )


def merge_utilization(table: KeyedTable, rows: DataFrame, load: str = "merge") -> None:
    """Upsert warehouse rows into a ``kept.utilization`` table. Loads may arrive out of order."""
    table.merge(rows, load, latest_rows, {QUARANTINE: filter_null_key_rows(rows)})


def append_labels(
    table: KeyedTable,
    days: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Label distinct aircraft-days using the events known so far and upsert them.

    ``table`` is a table returned by ``kept.open_labels_table``.
    """
    labels = days.join(
        find_first_logged_events(events, horizon_days), list(AIRCRAFT_DAY_KEY), "left"
    )
    table.upsert(
        labels.withColumn("label", col("event_id").isNotNull().cast("int")), "labels"
    )


def correct_labels(
    table: KeyedTable, late_events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Update stored labels from 0 to 1 where a late-arriving event falls within the horizon.

    Returns the corrections. Only the days affected by these events are read or written.
    """
    affected_days = materialize(find_first_logged_events(late_events, horizon_days))
    negatives = table.lookup(affected_days, AIRCRAFT_DAY_KEY).filter(col("label") == 0)
    corrections = materialize(
        affected_days.join(negatives, list(AIRCRAFT_DAY_KEY), "left_semi")
    )
    table.upsert(corrections.withColumn("label", lit(1)), "corrections")
    return corrections
