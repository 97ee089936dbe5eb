"""Transformations for the warehouse utilization table, which records daily usage per aircraft."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, struct

from hangarcast.defaults import AIRCRAFT_DAY_KEY, FEATURES
from hangarcast.functions.numbers import all_not_null, round_hundredths
from hangarcast.functions.times import as_date
from hangarcast.operators.columns import require_columns

# Maps warehouse column names to the names used in this library.
COLUMN_MAPPING = {
    "aircraftid": "aircraft_id",
    "timeid": "day",
    "flighthours": "flight_hours",
    "flightcycles": "flight_cycles",
    "delayedminutes": "delayed_minutes",
    "unscheduledoutofservice": "unscheduled_out_of_service",
}
WAREHOUSE_KEY = ("aircraftid", "timeid")
WAREHOUSE_MEASURES = tuple(name for name in COLUMN_MAPPING if name not in WAREHOUSE_KEY)


def project_utilization(table: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and rename the columns in ``COLUMN_MAPPING``, passing through any ``extra_cols``."""
    require_columns(table, [*COLUMN_MAPPING, *extra_cols], "utilization table")
    renamed = table.select(
        *(col(old).alias(new) for old, new in COLUMN_MAPPING.items()), *extra_cols
    )
    return renamed.withColumn("day", col("day").try_cast("date"))


def raw_usage(table: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rows with a non-null aircraft and day, leaving their measures unrounded."""
    return project_utilization(table, *extra_cols).filter(
        all_not_null(AIRCRAFT_DAY_KEY)
    )


def filter_null_key_rows(table: DataFrame) -> DataFrame:
    """Return the unmodified warehouse rows that lack an aircraft ID or a valid date."""
    return table.filter(
        col("aircraftid").isNull() | col("timeid").try_cast("date").isNull()
    )


def normalize_measures(usage: DataFrame) -> DataFrame:
    """Round hours to two decimal places and truncate cycles and delay, as the model expects.

    Nulls are preserved and implausible values are not corrected.
    """
    hours, cycles, delay, out_of_service = (
        col(COLUMN_MAPPING[name]).try_cast("double") for name in WAREHOUSE_MEASURES
    )
    return usage.withColumns(
        {
            "flight_hours": round_hundredths(hours),
            "flight_cycles": cycles.try_cast("int"),
            "delayed_minutes": delay.try_cast("int"),
            "unscheduled_out_of_service": rint(out_of_service).try_cast("int"),
        }
    )


def extract_usage_features(table: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key and three model features for rows with a non-null key, keeping duplicates."""
    return normalize_measures(raw_usage(table, *extra_cols)).select(
        *AIRCRAFT_DAY_KEY, *FEATURES, *extra_cols
    )


def get_distinct_usage_days(table: DataFrame) -> DataFrame:
    """Return the distinct aircraft-days that have a utilization row."""
    return raw_usage(table).select(*AIRCRAFT_DAY_KEY).distinct()


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows in which all three model features are non-null."""
    return df.filter(all_not_null(FEATURES))


def filter_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with at least one null feature."""
    return df.filter(~all_not_null(FEATURES))


def since(df: DataFrame, start_date: date | str) -> DataFrame:
    """Keep rows dated on or after ``start_date``."""
    return df.filter(col("day") >= as_date(start_date))


def latest_rows(table: DataFrame) -> DataFrame:
    """Deduplicate to the latest warehouse row per aircraft-day, for batch or streaming input.

    The row with the latest ``loaded_at`` is kept. Ties are broken by the greatest measures, with
    nulls sorting lowest, so the result does not depend on input order.
    """
    require_columns(table, [*COLUMN_MAPPING, "loaded_at"], "utilization table")
    latest_record = F.max(struct("loaded_at", *WAREHOUSE_MEASURES)).alias("winner")
    return (
        table.filter(all_not_null(WAREHOUSE_KEY))
        .groupBy(*WAREHOUSE_KEY)
        .agg(latest_record)
        .select(
            *WAREHOUSE_KEY,
            *(f"winner.{name}" for name in (*WAREHOUSE_MEASURES, "loaded_at")),
        )
    )
