"""Jobs that preprocess a training matrix for models other than the built-in decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.defaults import FEATURES
from hangarcast.jobs.extract import load_matrix
from hangarcast.jobs.output import publishing
from hangarcast.learning import spark_ml
from hangarcast.learning.sampling import (
    select_balanced_rows,
    count_classes,
    with_undersampling_columns,
)
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.sources import Source

CODED_COLUMNS = ("hours_indexed", "cycles_indexed", "delay_indexed")


def publish_balanced_set(
    spark: SparkSession,
    matrix: Source,
    output: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Undersample the negatives and publish them with all positives as ``training_set``.

    Its class counts are published as ``metrics``. Returns every valid row with its sampling
    probability (``keep_chance``) and whether it was sampled (``kept``).
    """
    with publishing(spark, output) as out:
        matrix_df = with_undersampling_columns(
            load_matrix(spark, matrix, out), settings
        )
        training_set = out.write(select_balanced_rows(matrix_df), "training_set")
        out.report(count_classes(training_set))
    return matrix_df


def publish_category_codes(
    spark: SparkSession,
    matrix: Source,
    output: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish the category ``codes`` of low-cardinality features for use at scoring time.

    Returns every valid row with those features encoded.
    """
    with publishing(spark, output) as out:
        matrix_df = load_matrix(spark, matrix, out)
        fitted_codes = spark_ml.fit_category_codes(matrix_df, settings.max_categories)
        codes_df = out.write(
            spark_ml.category_codes_to_df(spark, fitted_codes).coalesce(1), "codes"
        )
    codes = spark_ml.category_codes_from_df(codes_df)
    encoded_cols = {
        alias: spark_ml.encode_feature(name, codes)
        for name, alias in zip(FEATURES, CODED_COLUMNS)
    }
    return matrix_df.withColumns(encoded_cols).drop(*FEATURES)
