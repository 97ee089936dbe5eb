"""Source data quality checks, training data coverage and delivery latency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    inline,
    least,
    lit,
    struct,
    when,
)

from hangarcast.defaults import (
    AIRCRAFT_DAY_KEY,
    FEATURES,
    HORIZON_DAYS,
    SCHEDULED_KINDS,
    UNSCHEDULED_KINDS,
)
from hangarcast.functions.numbers import all_not_null, safe_divide, sum_or_zero
from hangarcast.functions.times import month_start
from hangarcast.operators.events import normalize_events
from hangarcast.operators.labels import expand_horizon
from hangarcast.operators.utilization import project_utilization

UTILIZATION = "aircraftutilization"
MAINTENANCE_LOG = "maintenanceevents"


def audit_sources(utilization: DataFrame, log: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, scanning each table once."""
    usage_violations = _count_usage_violations(utilization)
    log_violations = _count_log_violations(log)
    by_aircraft = usage_violations.join(
        log_violations, "aircraft_id", "full"
    ).withColumn(
        "unknown_aircraft",
        when(
            col("aircraft_id").isNotNull() & col(UTILIZATION).isNull(),
            col(MAINTENANCE_LOG),
        ),
    )
    checks_by_source = {
        UTILIZATION: "null_key null_measure negative_measure over_24_hours repeated_key".split(),
        MAINTENANCE_LOG: "null_field unknown_kind unknown_aircraft double_entry".split(),
    }
    findings = (
        struct(
            lit(check).alias("check_name"),
            lit(source).alias("source"),
            sum_or_zero(check).alias("failing_rows"),
            sum_or_zero(source).alias("total_rows"),
        )
        for source, checks in checks_by_source.items()
        for check in checks
    )
    return by_aircraft.agg(array(*findings).alias("findings")).select(
        inline("findings")
    )


def _count_usage_violations(utilization: DataFrame) -> DataFrame:
    """Count total utilization rows and violations of each check per aircraft."""
    has_key = all_not_null(AIRCRAFT_DAY_KEY)
    counts = {
        UTILIZATION: F.count("*"),
        "null_key": count_if(~has_key),
        "null_measure": count_if(~all_not_null(FEATURES)),
        "negative_measure": count_if(least(*FEATURES) < 0),
        "over_24_hours": count_if(col("flight_hours") > 24),
        "repeated_key": when(has_key, F.count("*") - 1),
    }
    return _sum_by_aircraft(
        project_utilization(utilization), list(AIRCRAFT_DAY_KEY), counts
    )


def _count_log_violations(log: DataFrame) -> DataFrame:
    """Count total log rows and violations of each check per aircraft."""
    fields = ["aircraft_id", "start_time", "subsystem", "kind"]
    counts = {
        MAINTENANCE_LOG: F.count("*"),
        "null_field": count_if(~all_not_null(fields)),
        "unknown_kind": count_if(
            ~col("kind").isin(*UNSCHEDULED_KINDS, *SCHEDULED_KINDS)
        ),
        "double_entry": F.count("*") - 1,
    }
    return _sum_by_aircraft(normalize_events(log), fields, counts)


def _sum_by_aircraft(
    df: DataFrame, group_cols: list[str], counts: dict[str, Column]
) -> DataFrame:
    by_key = df.groupBy(*group_cols).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return by_key.groupBy("aircraft_id").agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def compute_monthly_coverage(
    usage: DataFrame,
    sensor_days: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count matched and unmatched utilization and sensor days per aircraft and month."""

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select(*AIRCRAFT_DAY_KEY, lit(source).alias("source"))

    tagged_days = (
        tag_source(usage, "flown")
        .unionByName(tag_source(sensor_days, "measured"))
        .unionByName(tag_source(expand_horizon(events, horizon_days), "positive"))
    )
    sources = ("flown", "measured", "positive")
    daily_flags = tagged_days.groupBy(*AIRCRAFT_DAY_KEY).agg(
        *(bool_or(col("source") == source).alias(source) for source in sources)
    )
    has_usage, has_readings, is_positive = map(col, sources)
    return (
        daily_flags.filter(has_usage | has_readings)
        .groupBy("aircraft_id", month_start("day").alias("month"))
        .agg(
            count_if(has_usage & has_readings).alias("matched_days"),
            count_if(has_usage & ~has_readings).alias("utilization_only_days"),
            count_if(has_readings & ~has_usage).alias("sensor_only_days"),
            count_if(has_usage & ~has_readings & is_positive).alias(
                "lost_positive_days"
            ),
        )
    )


def compute_delivery_latency_curves(
    sources: Mapping[str, DataFrame],
    thresholds_days: Sequence[int] = (0, 1, 3, 7, 14, 30, 60),
) -> DataFrame:
    """Compute the share of each source's rows delivered within each threshold of calendar days.

    Each source has two columns: event time, then delivery time. Rows missing either are ignored.
    """

    def compute_curve(name: str, df: DataFrame) -> DataFrame:
        event_date, delivery_date = (col(column).cast("date") for column in df.columns)
        latency_days = datediff(delivery_date, event_date)
        points = (
            struct(
                lit(name).alias("source"),
                lit(threshold).alias("within_days"),
                count_if(latency_days <= threshold).alias("delivered_rows"),
                F.count(latency_days).alias("total_rows"),
            )
            for threshold in thresholds_days
        )
        return df.agg(array(*points).alias("points")).select(inline("points"))

    curves = reduce(
        lambda acc, df: acc.union(df), map(compute_curve, sources, sources.values())
    )
    return curves.withColumn("share", safe_divide("delivered_rows", "total_rows"))
