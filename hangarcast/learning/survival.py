"""Survival analysis of the time to an aircraft's next unscheduled event.

A binary label discards timing information, and a regression on the remaining days must drop
every history that ends without an event, which biases its estimates low. A Weibull accelerated
failure time (AFT) model also uses these right-censored histories, as lower bounds on survival time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    datediff,
    exp,
    expm1,
    lit,
    log1p,
    unix_date,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY, HORIZON_DAYS
from hangarcast.functions.numbers import safe_divide
from hangarcast.functions.times import trailing_days_window
from hangarcast.learning.spark_ml import build_assembler
from hangarcast.operators import history

COVARIATES = (
    "wear",
    "daily_hours",
    "daily_cycles",
    "daily_delay",
    "sensor_rise",
    "has_failed",
)

# Rolling window length for the usage and sensor means, including the current day.
RECENT_DAYS = 3


@dataclass(frozen=True)
class SurvivalModel:
    """Fitted Weibull AFT model parameters.

    log(days to event) = intercept + coefficients . covariates + scale * Gumbel noise.
    """

    intercept: float
    coefficients: dict[str, float]
    scale: float

    def days_until(self, probability: float) -> Column:
        """Return the time-to-event quantile, in days, for the given probability."""
        return self._typical_days() * F.pow(-log1p(lit(-probability)), self.scale)

    def chance_within(self, days: float) -> Column:
        """Return the probability that an event starts within the given number of days."""
        return -expm1(-F.pow(days / self._typical_days(), 1 / self.scale))

    def _typical_days(self) -> Column:
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return exp(sum(terms, lit(self.intercept)))


def build_survival_dataset(
    usage: DataFrame, events: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build point-in-time covariates and survival labels for each aircraft-day.

    ``duration`` is the time from the start of the day to the next event if ``observed`` is 1.
    Otherwise it is right-censored at the end of the aircraft's last day in service.
    """
    days = (
        history.build_timeline(usage, events, readings)
        .transform(history.with_usage_since_event)
        .transform(history.with_next_event)
        .transform(_with_covariates)
        .filter(col("usage_rows") > 0)
    )
    last_day = F.max("day").over(Window.partitionBy("aircraft_id"))
    observed = coalesce(col("next_event_day") <= last_day, lit(False))
    duration = when(observed, col("days_to_event") + 0.5)
    return days.select(
        *AIRCRAFT_DAY_KEY,
        "last_event_day",
        (col("day") == last_day).alias("is_latest"),
        *COVARIATES,
        duration.otherwise(datediff(last_day, "day") + 1.0).alias("duration"),
        observed.cast("double").alias("observed"),
    )


def _with_covariates(days: DataFrame) -> DataFrame:
    # Reset the window after each event: a repair follows, so earlier symptoms are not predictive.
    since_event_window = Window.partitionBy("aircraft_id", "last_event_day").orderBy(
        unix_date("day")
    )
    recent_window = since_event_window.rangeBetween(1 - RECENT_DAYS, 0)
    cumulative_window = trailing_days_window(Window.unboundedPreceding, 0)

    def mean(
        sum_col: str, count_col: str, window: WindowSpec = recent_window
    ) -> Column:
        return safe_divide(
            F.sum(sum_col).over(window).cast("double"), F.sum(count_col).over(window)
        )

    def asinh_transform(column: Column) -> Column:
        # asinh is log-like, but defined for the zero and negative values in the source data.
        return asinh(coalesce(column.cast("double"), lit(0.0)))

    return days.withColumns(
        {
            "wear": asinh_transform(col("hours_since")),
            "daily_hours": asinh_transform(mean("flight_hours", "usage_rows")),
            "daily_cycles": asinh_transform(mean("flight_cycles", "usage_rows")),
            "daily_delay": asinh_transform(mean("delayed_minutes", "usage_rows")),
            "sensor_rise": asinh_transform(
                mean("total", "readings") - mean("total", "readings", cumulative_window)
            ),
            "has_failed": col("last_event_day").isNotNull().cast("double"),
        }
    )


def fit_survival_model(dataset: DataFrame) -> SurvivalModel | None:
    """Fit an AFT model on ``build_survival_dataset`` output. Return None if no event is observed."""
    if dataset.filter(col("observed") == 1).isEmpty():
        return None
    regression = AFTSurvivalRegression(labelCol="duration", censorCol="observed")
    model = regression.fit(build_assembler(COVARIATES).transform(dataset))
    coefficients = dict(zip(COVARIATES, model.coefficients.toArray().tolist()))
    return SurvivalModel(model.intercept, coefficients, model.scale)


def remaining_days(dataset: DataFrame, model: SurvivalModel | None) -> DataFrame:
    """Predict each aircraft's time to event as of its latest day.

    Return the median, an 80% prediction interval and the probability of an event within a week.
    """
    names = ("remaining_days", "earliest_days", "latest_days", "horizon_risk")
    predictions = [lit(None).cast("double")] * len(names)
    if model:
        predictions = [
            *map(model.days_until, (0.5, 0.1, 0.9)),
            model.chance_within(HORIZON_DAYS),
        ]
    return dataset.filter("is_latest").select(
        "aircraft_id",
        col("day").alias("as_of"),
        "last_event_day",
        *(column.alias(name) for name, column in zip(names, predictions)),
    )
