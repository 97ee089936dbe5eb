"""Intermediate DataFrames for each batch job step, for tracing row-level lineage.

These plans use the same operators as the jobs and are listed in execution order.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hangarcast.defaults import (
    AIRCRAFT_DAY_KEY,
    BALANCE_FACTOR,
    FEATURES,
    FEATURES_WITH_SENSOR,
    SCORING_START,
    UNKNOWN_LABEL,
)
from hangarcast.functions.times import day_text
from hangarcast.jobs.sensor_input import SensorMode, load_daily_means
from hangarcast.jobs.train import train
from hangarcast.learning import sampling
from hangarcast.learning.metrics import CONFUSION_COLUMNS, with_metrics
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS
from hangarcast.learning.spark_ml import build_assembler
from hangarcast.learning.trials import Trial, run_trials
from hangarcast.operators import daily_means, labels, sensor_files, utilization
from hangarcast.operators.events import normalize_events
from hangarcast.operators.matrix import assemble_scoring_matrix, with_sensor_mean
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    MATRIX_LINES,
    STORED_MEANS,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.runtime import create_literal_table, materialize, scratch_folder
from hangarcast.sources import SavedModel, libsvm, mean_store


def derive_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flight date from each sensor file name; null if the name is malformed."""
    return derive_file_key(spark, data_dir).drop("aircraft_id")


def derive_file_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the aircraft-day key from each sensor file name."""
    files = sensor_files.filter_csv_files(FleetDataset(spark, data_dir).table(FILES))
    return sensor_files.with_file_key(files).select("file_name", *AIRCRAFT_DAY_KEY)


def explode_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sensor files with valid names into one row per line."""
    files = sensor_files.filter_valid_files(FleetDataset(spark, data_dir).table(FILES))
    return sensor_files.explode_lines(files).select("file_name", "line_no", "line")


def filter_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out empty lines and headers."""
    return explode_file_lines(spark, data_dir).filter(
        sensor_files.is_data_line(col("line"))
    )


def extract_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor value from each data line; null if it is missing or invalid."""
    return sensor_files.with_values(filter_data_lines(spark, data_dir)).drop("line")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest preview: the first five daily means ordered by aircraft and day."""
    return daily_means.preview_means(FleetDataset(spark, data_dir).file_means())


def sink_sensor_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live feed's daily means to an Avro store and read them back."""
    path = f"{scratch_folder(spark, 'store')}/{mean_store.MEANS}"
    store = mean_store.write_means(FleetDataset(spark, data_dir).live_means(), path)
    return daily_means.filter_valid_stored_means(store.read(spark))


def flatten_sensor_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored mean's nested key into top-level columns, keeping invalid rows."""
    flattened_df = daily_means.flatten_stored_means(
        FleetDataset(spark, data_dir).table(STORED_MEANS)
    )
    return flattened_df.select(*daily_means.MEAN_COLUMNS)


def load_sensor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily means in both sensor modes and union them, tagged by mode."""

    def load_means_for_mode(table_name: str, mode: SensorMode) -> DataFrame:
        valid_df, _ = load_daily_means(
            FleetDataset(spark, data_dir).table(table_name), mode
        )
        return valid_df.withColumn("sensor_mode", lit(mode.value))

    return load_means_for_mode(FILES, SensorMode.FILES).unionByName(
        load_means_for_mode(STORED_MEANS, SensorMode.STORE)
    )


def project_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six required warehouse columns and rename them to the internal schema."""
    return utilization.project_utilization(
        FleetDataset(spark, data_dir).table(UTILIZATION)
    )


def normalize_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and truncate the measures in the projected utilization rows."""
    return utilization.normalize_measures(project_utilization(spark, data_dir))


def format_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each utilization row's day as the string key used by the mean store."""
    day_text_col = day_text(col("day")).alias("day_text")
    return (
        FleetDataset(spark, data_dir)
        .raw_usage()
        .select(*AIRCRAFT_DAY_KEY, day_text_col)
    )


def derive_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the start date of each maintenance log entry."""
    events_df = normalize_events(FleetDataset(spark, data_dir).table(MAINTENANCE))
    return events_df.select("event_id", "start_time", "event_day")


def filter_unscheduled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft, start time and subsystem of the unscheduled events used for labels."""
    return (
        FleetDataset(spark, data_dir)
        .events()
        .select("aircraft_id", "start_time", "subsystem")
    )


def expand_prior_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each event into rows for the event day and the six preceding days."""
    return labels.expand_horizon(FleetDataset(spark, data_dir).events()).select(
        "event_id", *AIRCRAFT_DAY_KEY
    )


def join_labels_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each utilization row to its horizon's event count; null if there are no events."""
    fleet = FleetDataset(spark, data_dir)
    return labels.with_horizon_event_count(fleet.usage(), fleet.events())


def derive_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon event count and the binary label derived from it."""
    return labels.with_label_from_event_count(join_labels_left(spark, data_dir)).drop(
        *FEATURES
    )


def join_sensor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join labelled utilization rows with the daily sensor means."""
    fleet = FleetDataset(spark, data_dir)
    return with_sensor_mean(fleet.labelled_usage(), fleet.file_means())


def project_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features, sensor mean and label from the training matrix, dropping the keys."""
    return FleetDataset(spark, data_dir).matrix().select(*FEATURES_WITH_SENSOR, "label")


def assemble_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a labelled feature vector for each complete training matrix row."""
    return _assemble_vectors(
        utilization.filter_complete_rows(FleetDataset(spark, data_dir).matrix())
    )


def sink_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complete training matrix rows in LibSVM format and read the lines back."""
    path = f"{scratch_folder(spark, 'matrix')}/{libsvm.LIBSVM}"
    complete_df = utilization.filter_complete_rows(
        FleetDataset(spark, data_dir).matrix()
    )
    libsvm.write_libsvm(complete_df, col("label"), path)
    return spark.read.text(path).toDF("line")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split's class counts and the resulting negative sampling rate."""
    counts = sampling.count_classes(_load_training_split(spark, data_dir)).first()
    sampling_rate = sampling.negative_sampling_rate(
        counts.positives, counts.total_rows, BALANCE_FACTOR
    )
    schema = "total_rows bigint, positives bigint, negatives bigint, keep_chance double"
    return create_literal_table(spark, [(*counts, sampling_rate)], schema)


def filter_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split's positive rows, which are never undersampled."""
    return _load_training_split(spark, data_dir).filter(col("label") == 1)


def undersample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split's negative rows after undersampling."""
    return union_balanced(spark, data_dir).filter(col("label") == 0)


def union_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebalanced training set used to fit the decision tree."""
    return sampling.select_balanced_rows(
        sampling.with_undersampling_columns(_load_training_split(spark, data_dir))
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return its node table."""
    return _get_trained_model(FleetDataset(spark, data_dir)).read(spark)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, reload its saved Spark ML pipeline and score each matrix row."""
    fleet = FleetDataset(spark, data_dir)
    predictions = (
        _get_trained_model(fleet).load_pipeline(spark).transform(fleet.lines())
    )
    return predictions.select("line_id", "label", "prediction")


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree and compute its accuracy and error on the holdout set."""
    return with_metrics(
        _compute_holdout_counts(FleetDataset(spark, data_dir)), "accuracy", "test_error"
    )


def evaluate_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree and compute its weighted and positive-class recall on the holdout set."""
    counts = _compute_holdout_counts(FleetDataset(spark, data_dir))
    return with_metrics(counts, "weighted_recall", "positive_recall")


def filter_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilization rows on or after ``SCORING_START``."""
    return utilization.since(FleetDataset(spark, data_dir).usage(), SCORING_START)


def join_sensor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join complete utilization rows in the scoring period with the daily sensor means."""
    return assemble_scoring_matrix(
        filter_from_date(spark, data_dir), FleetDataset(spark, data_dir).file_means()
    )


def assemble_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector with a placeholder label for each scoring row."""
    return _assemble_vectors(
        join_sensor_scoring(spark, data_dir).withColumn("label", lit(UNKNOWN_LABEL))
    )


def predict_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the production model's prediction to each scoring row."""
    return (
        FleetDataset(spark, data_dir)
        .tree()
        .predict(join_sensor_scoring(spark, data_dir))
    )


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each prediction followed by its input features."""
    return predict_new_rows(spark, data_dir).select("prediction", *FEATURES)


def count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored and flagged rows."""
    flagged_count = count_if(col("prediction") == 1).alias("flagged_rows")
    return predict_new_rows(spark, data_dir).agg(
        count("*").alias("scored_rows"), flagged_count
    )


def sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the predictions as text and read the lines back."""
    path = f"{scratch_folder(spark, 'scores')}/lines"
    libsvm.write_prediction_lines(predict_new_rows(spark, data_dir), path)
    return spark.read.text(path).toDF("line")


def _assemble_vectors(df: DataFrame) -> DataFrame:
    features = vector_to_array("features").alias("features")
    label = col("label").cast("double")
    return build_assembler().transform(df).select(*AIRCRAFT_DAY_KEY, label, features)


def _load_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetDataset(spark, data_dir).lines().filter(~sampling.is_holdout())


def _compute_holdout_counts(fleet: FleetDataset) -> DataFrame:
    (trial_result,) = run_trials(
        materialize(fleet.lines()), [Trial.with_holdout(DEFAULT_TREE_SETTINGS)]
    )
    return create_literal_table(
        fleet.spark, [trial_result.require_model().confusion], CONFUSION_COLUMNS
    )


def _get_trained_model(fleet: FleetDataset) -> SavedModel:
    model_path = scratch_folder(fleet.spark, "model")
    train(fleet.spark, fleet.source(MATRIX_LINES), model_path)
    return SavedModel(model_path)
