"""Batch job that builds the labelled training matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hangarcast.jobs.output import publishing
from hangarcast.jobs.sensor_input import SENSOR_FAULTS, SensorMode, load_daily_means
from hangarcast.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from hangarcast.operators.matrix import assemble_training_matrix
from hangarcast.operators.utilization import (
    filter_complete_rows,
    filter_incomplete_rows,
    extract_usage_features,
)
from hangarcast.sources import Source
from hangarcast.sources.libsvm import LIBSVM, write_libsvm

MATRIX_ROWS = "rows"


def build_matrix(
    spark: SparkSession,
    *,
    utilization: Source,
    maintenance: Source,
    sensors: Source,
    sensor_mode: SensorMode | str = SensorMode.FILES,
    output: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    tag: str = "run",
) -> DataFrame:
    """Join utilization, sensor means and labels, and publish the result for training.

    The matrix is written in two formats: Parquet with keys and sensor means (``rows``, which is
    returned), and LibSVM text (``libsvm``). LibSVM cannot represent nulls, so rows with a null
    feature are excluded from that output and quarantined.
    """
    mode = SensorMode(sensor_mode)
    usage = extract_usage_features(utilization.read(spark))
    events = rule.events(maintenance.read(spark))
    means, errors = load_daily_means(sensors.read(spark), mode)
    training_df = assemble_training_matrix(
        usage,
        means,
        events,
        rule.horizon_days,
        one_mean_per_day=mode is SensorMode.FILES,
    )
    with publishing(spark, output, tag) as out:
        out.quarantine(errors, SENSOR_FAULTS)
        matrix = out.write(training_df, MATRIX_ROWS)
        out.quarantine(filter_incomplete_rows(matrix), "null_features")
        write_libsvm(filter_complete_rows(matrix), col("label"), out.path(LIBSVM))
    return matrix
