"""Batch job that predicts unscheduled maintenance for recent aircraft-days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hangarcast.defaults import SCORING_START, UNKNOWN_LABEL
from hangarcast.functions.times import DateRange, as_date
from hangarcast.jobs.output import publishing
from hangarcast.jobs.sensor_input import SENSOR_FAULTS, SensorMode, load_daily_means
from hangarcast.learning.tree import DecisionTree
from hangarcast.operators.matrix import assemble_scoring_matrix
from hangarcast.operators.utilization import (
    filter_incomplete_rows,
    since,
    extract_usage_features,
)
from hangarcast.sources import Source
from hangarcast.sources.libsvm import LIBSVM, write_libsvm, write_prediction_lines

PREDICTIONS = "predictions"
PREDICTION_LINES = "prediction_lines"


def score(
    spark: SparkSession,
    *,
    utilization: Source,
    sensors: Source,
    sensor_mode: SensorMode | str = SensorMode.FILES,
    model: Source,
    output: str,
    from_date: date | str = SCORING_START,
    tag: str = "run",
) -> DataFrame:
    """Use a saved model to score each aircraft-day with a sensor mean from ``from_date`` onward.

    A prediction of 1 means that an event is expected within the horizon. The job publishes the
    keyed ``predictions``, which it returns, a text export of them (``prediction_lines``) and the
    scored matrix (``libsvm``). Rows with a null feature cannot be scored and are quarantined.
    """
    mode = SensorMode(sensor_mode)
    first_day = as_date(from_date)
    tree = DecisionTree.from_table(model.read(spark))
    usage = since(extract_usage_features(utilization.read(spark)), first_day)
    with publishing(spark, output, tag) as out:
        out.quarantine(filter_incomplete_rows(usage), "null_features")
        means, errors = load_daily_means(
            sensors.read(spark), mode, DateRange(first_day)
        )
        out.quarantine(errors, SENSOR_FAULTS)
        predictions = out.write(
            tree.predict(assemble_scoring_matrix(usage, means)), PREDICTIONS
        )
        out.meanwhile(write_prediction_lines, predictions, out.path(PREDICTION_LINES))
        write_libsvm(predictions, lit(UNKNOWN_LABEL), out.path(LIBSVM))
    return predictions
