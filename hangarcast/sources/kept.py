"""Tables maintained by the incremental and streaming jobs.

Each function opens a table for both writers and readers: ``alerts(spark, location).read()``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, struct, when

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.file_names import parse_date_prefix
from hangarcast.functions.times import ALL_DATES, DateRange, day_text
from hangarcast.operators.feed import AIRCRAFT_HOUR, READING_KEY
from hangarcast.operators.sensor_files import with_mean
from hangarcast.operators.utilization import WAREHOUSE_KEY
from hangarcast.sources import schemas
from hangarcast.sources.loaded_tables import AppendTable, KeyedTable

_DAY_KEY_SCHEMA = "aircraft_id string, day date"
_FEATURES_SCHEMA = "flight_hours double, flight_cycles int, delayed_minutes int"
_SPAN_SCHEMA = "first_ts timestamp_ntz, last_ts timestamp_ntz, readings bigint"


def totals(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of sensor counts and sums per aircraft-day.

    Unlike means, these are additive, so new files can be merged in.
    """
    schema = f"{_DAY_KEY_SCHEMA}, files bigint, readings bigint, total double"
    return KeyedTable(spark, location, schema, AIRCRAFT_DAY_KEY, col("day"))


@dataclass(frozen=True)
class RunningMeans:
    """Sensor source backed by a ``totals`` table, for the matrix or scoring job in store mode."""

    location: str
    period: DateRange = ALL_DATES

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current means for the period, in the mean store's schema."""
        key = struct(
            col("aircraft_id").alias("aircraft"), day_text(col("day")).alias("day_text")
        )
        means_df = with_mean(totals(spark, self.location).read(self.period))
        return means_df.select(
            key.alias("mean_key"), col("sensor_avg").alias("mean_value")
        )


def utilization(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table holding the latest warehouse row for each aircraft-day."""
    return KeyedTable(
        spark, location, schemas.UTILIZATION, WAREHOUSE_KEY, col("timeid")
    )


def open_labels_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of aircraft-day labels. Positives record their event and when it was known."""
    schema = f"{_DAY_KEY_SCHEMA}, label int, known_at timestamp_ntz, event_id bigint"
    return KeyedTable(spark, location, schema, AIRCRAFT_DAY_KEY, col("day"))


def live_labels(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of labels and event counts per aircraft-day."""
    schema = f"{_DAY_KEY_SCHEMA}, events bigint, label int"
    return KeyedTable(spark, location, schema, AIRCRAFT_DAY_KEY, col("day"))


def predictions(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table holding the latest prediction for each aircraft-day with a sensor mean."""
    schema = (
        f"{_DAY_KEY_SCHEMA}, {_FEATURES_SCHEMA}, sensor_avg double, prediction double"
    )
    return KeyedTable(spark, location, schema, AIRCRAFT_DAY_KEY, col("day"))


def retrained_predictions(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of each aircraft-day's latest prediction and its model's selection date."""
    schema = (
        f"{_DAY_KEY_SCHEMA}, {_FEATURES_SCHEMA}, prediction double, contest_day date"
    )
    return KeyedTable(spark, location, schema, AIRCRAFT_DAY_KEY, col("day"))


def open_clean_readings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of readings deduplicated by flight and timestamp."""
    schema = f"flight_id string, ts timestamp_ntz, {_DAY_KEY_SCHEMA}, value double, received_at timestamp_ntz"
    return KeyedTable(spark, location, schema, READING_KEY, _to_date("ts"))


def hours(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of hourly aggregates per aircraft: count, sum, maximum and late arrivals."""
    schema = (
        "aircraft_id string, window_start timestamp_ntz, readings bigint, total double, "
        "max_value double, late_readings bigint"
    )
    return KeyedTable(spark, location, schema, AIRCRAFT_HOUR, _to_date("window_start"))


def sessions(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of operating sessions per aircraft.

    A session is stored under its end date, or under a null date in the rare case that it spans a
    full calendar day. Any session overlapping a day is therefore under that day, the next or null.
    """
    schema = f"aircraft_id string, {_SPAN_SCHEMA}, total double"
    key = ["aircraft_id", "first_ts", "last_ts"]
    ends_by_next_day = datediff(_to_date("last_ts"), _to_date("first_ts")) <= 1
    return KeyedTable(
        spark, location, schema, key, when(ends_by_next_day, _to_date("last_ts"))
    )


def alerts(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of alerts: runs of consecutive readings above the threshold in a flight."""
    schema = f"flight_id string, {_SPAN_SCHEMA}, peak double"
    return KeyedTable(
        spark, location, schema, ["flight_id", "first_ts"], _parse_flight_day()
    )


def open_flight_values_table(spark: SparkSession, location: str) -> AppendTable:
    """Open the full history of sensor values, used to recompute a flight's alerts."""
    schema = "flight_id string, ts timestamp_ntz, value double"
    return AppendTable(spark, location, schema, _parse_flight_day(), "flight_id")


def _to_date(col_name: str) -> Column:
    return col(col_name).cast("date")


def _parse_flight_day() -> Column:
    # Using the flight ID's date prefix keeps all rows of a flight in the same partition.
    return parse_date_prefix(col("flight_id"))
