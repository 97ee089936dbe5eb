"""Label aircraft-days by whether an event starts within the prediction horizon.

The horizon is short, so each event is exploded over the days leading up to it, which turns a
range join into an equi-join. A window over utilization rows would not work, because it would miss
events on days with no utilization row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    struct,
    when,
)

from hangarcast.defaults import (
    AIRCRAFT_DAY_KEY,
    HORIZON_DAYS,
    UNSCHEDULED_KINDS,
    TARGET_SUBSYSTEM,
)
from hangarcast.functions.numbers import safe_divide, sum_or_zero
from hangarcast.functions.times import date_sequence_ending_at
from hangarcast.operators.events import log_end, select_unscheduled_events
from hangarcast.operators.history import (
    NEXT_EVENT_COLUMNS,
    select_usage_days,
    build_timeline,
    with_next_event,
)
from hangarcast.operators.hot_keys import skew_aware_join


@dataclass(frozen=True)
class LabelRule:
    """The target events and the prediction horizon in days, including the event day."""

    subsystem: str = TARGET_SUBSYSTEM
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS
    horizon_days: int = HORIZON_DAYS

    def events(self, log: DataFrame) -> DataFrame:
        """Return the maintenance log events that match this rule."""
        return select_unscheduled_events(log, self.subsystem, self.kinds)


DEFAULT_LABEL_RULE = LabelRule()


def expand_horizon(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Explode each event into one row per ``day`` whose horizon includes it."""
    return events.withColumn(
        "day", explode(date_sequence_ending_at(col("event_day"), horizon_days))
    )


def count_horizon_events(
    events: DataFrame, horizon_days: int = HORIZON_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Count events in the horizon per aircraft-day and ``by`` columns, omitting zero counts."""
    return (
        expand_horizon(events, horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEY, *by)
        .agg(count("*").alias("events"), F.min("event_day").alias("first_event_day"))
    )


def with_horizon_event_count(
    df: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the ``events`` count for each row's horizon (null if none), preserving the row count."""
    event_counts = count_horizon_events(events, horizon_days).drop("first_event_day")
    return skew_aware_join(df, event_counts, AIRCRAFT_DAY_KEY, "left")


def with_label_from_event_count(df: DataFrame) -> DataFrame:
    """Add ``label``: 1 if ``events`` is above 0, else 0."""
    return df.withColumn("label", when(col("events") > 0, 1).otherwise(0))


def with_label(
    df: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``label`` to aircraft-day rows.

    Days censored by the end of the log get 0; ``compute_time_to_next_event`` identifies them.
    """
    return with_label_from_event_count(
        with_horizon_event_count(df, events, horizon_days)
    ).drop("events")


def build_subsystem_labels(
    aircraft_days: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row per given aircraft-day and subsystem with label 1; absent pairs imply 0."""
    event_counts = count_horizon_events(events, horizon_days, by=["subsystem"])
    return skew_aware_join(event_counts, aircraft_days, AIRCRAFT_DAY_KEY, "left_semi")


def with_subsystem_labels(
    df: DataFrame,
    events: DataFrame,
    subsystems: Sequence[str],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add one label column per subsystem (``label_0``, ``label_1``, ...) using a single join."""
    label_cols = {
        f"label_{index}": subsystem for index, subsystem in enumerate(subsystems)
    }
    daily_labels = (
        expand_horizon(events.filter(col("subsystem").isin(*subsystems)), horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(
            *(
                bool_or(col("subsystem") == subsystem).cast("int").alias(name)
                for name, subsystem in label_cols.items()
            )
        )
    )
    return skew_aware_join(df, daily_labels, AIRCRAFT_DAY_KEY, "left").fillna(
        0, list(label_cols)
    )


def find_first_logged_events(
    events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each positive aircraft-day's earliest logged event and its log time, ``known_at``."""
    earliest = F.min(struct(col("logged_at").alias("known_at"), "event_id"))
    by_day = (
        expand_horizon(events, horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(earliest.alias("first"))
    )
    return by_day.select(*AIRCRAFT_DAY_KEY, "first.*")


def compute_time_to_next_event(
    usage: DataFrame, log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Find each aircraft-day's next event; ``censored`` if none and its horizon exceeds the log."""
    log_covers_horizon = log_end(log).scalar() >= date_add("day", rule.horizon_days - 1)
    is_censored = col("next_event_day").isNull() & ~coalesce(
        log_covers_horizon, lit(False)
    )
    timeline = with_next_event(build_timeline(usage, rule.events(log)))
    return select_usage_days(timeline, *NEXT_EVENT_COLUMNS).withColumn(
        "censored", is_censored
    )


def compute_class_balance_by_horizon(
    usage: DataFrame, events: DataFrame, horizons: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Compute the share of positive rows for each horizon from a single lookahead window."""

    def count_labels(horizon: int) -> Column:
        positive_rows = when(col("days_to_event") < horizon, col("usage_rows"))
        return struct(
            lit(horizon).alias("horizon_days"),
            sum_or_zero("usage_rows").alias("total_rows"),
            sum_or_zero(positive_rows).alias("positive_rows"),
        )

    return (
        with_next_event(build_timeline(usage, events))
        .agg(array(*map(count_labels, horizons)).alias("balances"))
        .select(inline("balances"))
        .withColumn("positive_share", safe_divide("positive_rows", "total_rows"))
    )
