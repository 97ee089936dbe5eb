"""Streaming jobs that maintain one label or one prediction per aircraft-day.

Both aggregate in update mode, so each micro-batch emits only the aircraft-days that it changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from hangarcast.defaults import AIRCRAFT_DAY_KEY, SCORING_START
from hangarcast.functions.numbers import all_not_null
from hangarcast.functions.times import as_date
from hangarcast.learning.tree import DecisionTree
from hangarcast.operators.daily_means import compute_daily_means
from hangarcast.operators.labels import (
    DEFAULT_LABEL_RULE,
    LabelRule,
    with_label_from_event_count,
    expand_horizon,
)
from hangarcast.operators.pruning import DaySet
from hangarcast.operators.utilization import (
    latest_rows,
    raw_usage,
    extract_usage_features,
)
from hangarcast.runtime import cached
from hangarcast.sources import Source, kept
from hangarcast.streaming.runner import RunningStream, start


def track_labels(
    utilization: DataFrame,
    log: DataFrame,
    location: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    interval: str | None = None,
) -> RunningStream:
    """Upsert each aircraft-day's label from the utilization and maintenance log streams.

    A stream-stream outer join requires a watermark and would drop late events. Unioning the
    streams and aggregating by aircraft-day makes the result independent of arrival order.
    """
    table = kept.live_labels(utilization.sparkSession, location)
    positive_days = expand_horizon(rule.events(log), rule.horizon_days).select(
        *AIRCRAFT_DAY_KEY, "event_day"
    )
    event_counts = (
        raw_usage(utilization)
        .select(*AIRCRAFT_DAY_KEY)
        .unionByName(positive_days, allowMissingColumns=True)
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(
            count("event_day").alias("events"),
            bool_or(col("event_day").isNull()).alias("flown"),
        )
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        table.upsert(batch.hint("rebalance", "day"), load_id)

    return start(
        with_label_from_event_count(event_counts.filter("flown")),
        table,
        process_batch,
        interval,
    )


def track_predictions(
    utilization: DataFrame,
    readings: Source,
    model: Source,
    location: str,
    from_date: date | str = SCORING_START,
    interval: str | None = None,
) -> RunningStream:
    """Score warehouse rows as they are loaded and upsert the latest row's prediction per key.

    The model is loaded once. Each row uses the daily mean of the ``readings`` available at
    scoring time, and each micro-batch reads only the affected days. A restatement that sets a
    measure to null deletes that day's prediction.
    """
    spark = utilization.sparkSession
    start_date = as_date(from_date)
    tree = DecisionTree.from_table(model.read(spark))
    table = kept.predictions(spark, location)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            is_affected_day = DaySet.of(batch, "day").has_day("day")
            daily_means = compute_daily_means(
                readings.read(spark).filter(is_affected_day)
            )
            features = batch.join(daily_means, list(AIRCRAFT_DAY_KEY), "left")
            is_scorable = all_not_null(["sensor_avg", "prediction"])
            table.upsert(
                tree.predict(features).hint("rebalance", "day"),
                load_id,
                withdrawn=~is_scorable,
            )

    latest_usage = latest_rows(utilization.filter(col("timeid") >= start_date))
    return start(extract_usage_features(latest_usage), table, process_batch, interval)
