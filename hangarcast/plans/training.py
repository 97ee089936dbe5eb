"""Training data preparation and modelling experiments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from hangarcast.jobs import extract, prepare, train
from hangarcast.learning import alternatives, experiments, sampling, survival
from hangarcast.plans.fleet import (
    MAINTENANCE,
    MATRIX_LINES,
    READINGS,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.runtime import materialize, scratch_folder

BACKTEST_MONTHS = (date(2016, 9, 1), date(2016, 10, 1), date(2016, 11, 1))


def scan_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the LibSVM matrix and parse it into named columns."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    return extract.check_matrix(spark, matrix_source, scratch_folder(spark, "lines"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 70/30 train/test split of the matrix."""
    role = when(sampling.is_holdout(), "test").otherwise("train")
    return (
        FleetDataset(spark, data_dir)
        .lines()
        .select("line_id", "label", role.alias("role"))
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the negative class (days without an event) to about 60% of the training set."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    lines_df = prepare.publish_balanced_set(
        spark, matrix_source, scratch_folder(spark, "balanced")
    )
    return lines_df.select("line_id", "label", "keep_chance", "kept")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per label and index the labels by descending frequency."""
    return sampling.index_labels_by_frequency(FleetDataset(spark, data_dir).lines())


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode features with at most five distinct values as category indices."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    return prepare.publish_category_codes(
        spark, matrix_source, scratch_folder(spark, "codes")
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the full matrix and publish its nodes as a table."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    return train.publish_full_tree(spark, matrix_source, scratch_folder(spark, "model"))


def sweep_balance_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall error and recall across undersampling factors."""
    return experiments.compare_balance_factors(
        materialize(FleetDataset(spark, data_dir).lines())
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree depth by cross-validation, then refit at the best depth and save the model."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    return train.train_at_best_depth(
        spark, matrix_source, scratch_folder(spark, "model")
    )


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as an interpretable baseline for the tree."""
    return alternatives.fit_logistic_coefficients(FleetDataset(spark, data_dir).lines())


def train_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, which gives finer-grained risk scores than a single tree."""
    matrix_source = FleetDataset(spark, data_dir).source(MATRIX_LINES)
    scored_df = train.train_forest(
        spark, matrix_source, scratch_folder(spark, "forest")
    )
    return scored_df.select("line_id", "label", "role", "risk", "prediction")


def train_with_sensor_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether adding the sensor mean as a feature improves on the standard model."""
    matrix = FleetDataset(spark, data_dir).matrix()
    return train.train_with_sensor(spark, matrix, scratch_folder(spark, "model"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future performance by retraining for each month on earlier data only."""
    labelled_df = FleetDataset(spark, data_dir).labelled_usage()
    return train.backtest_months(
        spark, labelled_df, BACKTEST_MONTHS, scratch_folder(spark, "backtest")
    )


def train_per_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model for each of the five subsystems with the most failures."""
    fleet = FleetDataset(spark, data_dir)
    return train.train_subsystem_models(
        spark,
        utilization=fleet.source(UTILIZATION),
        maintenance=fleet.source(MAINTENANCE),
        models=scratch_folder(spark, "models"),
    )


def predict_time_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until each aircraft's next event using survival regression."""
    fleet = FleetDataset(spark, data_dir)
    survival_df = survival.build_survival_dataset(
        fleet.raw_usage(), fleet.events(), fleet.table(READINGS)
    )
    survival_df = materialize(survival_df)
    return survival.remaining_days(
        survival_df, survival.fit_survival_model(survival_df)
    )
