"""Streaming jobs for incoming sensor files and the live feed of readings.

Each takes a streaming DataFrame and the location of its target table, defined in
``sources.kept``. See ``runner.start`` for ``interval``.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, date_add, explode, lit, sequence

from hangarcast.functions.times import minutes
from hangarcast.jobs.incremental import merge_file_aggregates, find_unmerged_files
from hangarcast.jobs.output import QUARANTINE
from hangarcast.operators import feed
from hangarcast.operators.daily_means import is_valid_reading
from hangarcast.operators.hot_keys import TASK_ROWS
from hangarcast.operators.sensor_files import compute_file_stats
from hangarcast.runtime import cached, scratch_scope
from hangarcast.sources import SensorFolder, kept
from hangarcast.streaming.runner import RunningStream, start


def ingest_files(
    files: DataFrame, location: str, interval: str | None = None
) -> RunningStream:
    """Update daily sensor totals as files arrive, quarantining invalid file names and lines.

    The checkpoint ensures each file is delivered once, so there is no check for merged files.
    """
    table = kept.totals(files.sparkSession, location)

    def process_batch(file_stats: DataFrame, load_id: str) -> None:
        with cached(file_stats):
            merge_file_aggregates(table, file_stats, load_id)

    return start(compute_file_stats(files), table, process_batch, interval)


def ingest_folder(
    spark: SparkSession,
    folder: SensorFolder,
    location: str,
    interval: str | None = None,
) -> RunningStream:
    """Ingest a folder like ``ingest_files``, adding files Spark skips to the next micro-batch."""
    if not folder.fetch_skipped:
        return ingest_files(folder.stream(spark), location, interval)
    table = kept.totals(spark, location)

    def process_batch(new_files: DataFrame, load_id: str) -> None:
        with scratch_scope(), cached(folder.skipped(spark)) as skipped:
            with cached(
                compute_file_stats(
                    find_unmerged_files(table, skipped).unionByName(new_files)
                )
            ) as file_stats:
                merge_file_aggregates(table, file_stats, load_id)

    return start(folder.stream(spark), table, process_batch, interval)


def deduplicate(
    readings: DataFrame, location: str, interval: str | None = None
) -> RunningStream:
    """Deduplicate readings by flight and timestamp, quarantining incomplete ones.

    ``dropDuplicates`` would keep whichever duplicate is processed first. This keeps the one with
    the earliest ``received_at``, regardless of processing order.
    """
    table = kept.open_clean_readings_table(readings.sparkSession, location)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        is_complete = feed.is_complete_reading()
        rejected = {QUARANTINE: batch.filter(~is_complete)}
        table.merge(batch.filter(is_complete), load_id, feed.first_deliveries, rejected)

    return start(readings, table, process_batch, interval)


def track_hours(
    readings: DataFrame, location: str, interval: str | None = None
) -> RunningStream:
    """Maintain hourly sensor aggregates and late-reading counts for each aircraft."""
    table = kept.hours(readings.sparkSession, location)
    process_batch = partial(table.merge, combine=feed.add_hourly_parts)
    return start(feed.to_hourly_partials(readings), table, process_batch, interval)


def track_sessions(
    readings: DataFrame,
    location: str,
    gap_minutes: int = feed.SESSION_GAP_MINUTES,
    interval: str | None = None,
) -> RunningStream:
    """Sessionize each aircraft's readings. A late reading may merge two sessions."""
    table = kept.sessions(readings.sparkSession, location)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(feed.compute_activity_spans(batch, gap_minutes)) as spans:
            existing = table.lookup(
                _get_candidate_session_days(spans, gap_minutes), ["aircraft_id"]
            )
            table.replace(
                existing,
                feed.merge_spans(existing.unionByName(spans), gap_minutes),
                load_id,
            )

    return start(
        readings.select("aircraft_id", "ts", "value"), table, process_batch, interval
    )


def _get_candidate_session_days(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Return a placeholder session for each day that may store a session mergeable with a span."""
    first_day = (col("first_ts") - minutes(gap_minutes)).cast("date")
    last_day = (col("last_ts") + minutes(gap_minutes)).cast("date")
    days = array_append(
        sequence(first_day, date_add(last_day, 1)), lit(None).cast("date")
    )
    candidate_days = spans.select("aircraft_id", explode(days).alias("day"))
    midnight = col("day").cast("timestamp_ntz")
    return candidate_days.withColumns({"first_ts": midnight, "last_ts": midnight})


def raise_alerts(
    readings: DataFrame,
    location: str,
    limit: float = feed.ALERT_THRESHOLD,
    min_readings: int = feed.MIN_ALERT_READINGS,
    interval: str | None = None,
) -> RunningStream:
    """Maintain alerts for runs of consecutive readings above ``limit`` within a flight.

    A late reading may extend, split or retract an alert. The sensor values are therefore stored
    too, and alerts are recomputed from them for each flight in a micro-batch.
    """
    alerts_table = kept.alerts(readings.sparkSession, location)
    values_table = kept.open_flight_values_table(
        readings.sparkSession, f"{location}/values"
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with (
            cached(batch),
            cached(batch.select("flight_id").distinct()) as flights,
            cached(values_table.lookup(flights, ["flight_id"])) as history,
        ):
            if not values_table.has_load(load_id):
                values_table.append(batch, load_id)
            # On replay the history already includes this batch, but duplicates do not affect peaks.
            recompute_alerts(
                alerts_table.lookup(flights, ["flight_id"]),
                history.unionByName(batch),
                load_id,
            )

    def recompute_alerts(
        existing_alerts: DataFrame, values: DataFrame, load_id: str
    ) -> None:
        with cached(
            feed.find_candidate_flights(values, limit, min_readings)
        ) as candidates:
            max_readings = candidates.agg(F.max("readings")).first()[0] or 0
            task_rows = TASK_ROWS if max_readings > TASK_ROWS else None
            peaks = feed.compute_peak_values(
                feed.filter_candidate_readings(values, candidates)
            )
            # Cache only if a flight is too large for one task; otherwise the peaks are read once.
            with cached(peaks) if task_rows else nullcontext():
                new_alerts = feed.find_runs_above_threshold(
                    peaks, limit, min_readings, task_rows
                )
                alerts_table.replace(existing_alerts, new_alerts, load_id)

    valid_readings = readings.filter(is_valid_reading(*feed.READING_KEY)).select(
        *feed.READING_KEY, "value"
    )
    return start(valid_readings, alerts_table, process_batch, interval)
