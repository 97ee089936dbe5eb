"""Queries that run the batch jobs, from raw data ingestion to scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs import all_stages, extract, ingest, matrix, score, train
from hangarcast.plans.fleet import (
    FILES,
    MAINTENANCE,
    MATRIX_LINES,
    SAVED_TREE,
    STORED_MEANS,
    UTILIZATION,
    FleetDataset,
)
from hangarcast.runtime import scratch_folder


def ingest_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-flight files into mean sensor values per aircraft-day and store them."""
    files = FleetDataset(spark, data_dir).source(FILES)
    return ingest.ingest(spark, files, scratch_folder(spark, "store"))


def parse_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the per-flight files into a typed table of readings."""
    files = FleetDataset(spark, data_dir).source(FILES)
    return ingest.extract_readings(spark, files, scratch_folder(spark, "readings"))


def validate_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor files and lines that ingestion rejects, with the reason for each."""
    files = FleetDataset(spark, data_dir).source(FILES)
    return ingest.validate(spark, files, scratch_folder(spark, "faults"))


def extract_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a snapshot of the utilization table with the model's features."""
    utilization = FleetDataset(spark, data_dir).source(UTILIZATION)
    return extract.snapshot_utilization(
        spark, utilization, scratch_folder(spark, "usage")
    )


def extract_unscheduled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monitored subsystem's unscheduled events from the maintenance log."""
    return extract.extract_events(
        spark, FleetDataset(spark, data_dir).source(MAINTENANCE)
    )


def build_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the labelled matrix, using sensor means from the raw files."""
    return _build_matrix(FleetDataset(spark, data_dir), FILES, "files")


def build_training_matrix_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the labelled matrix, using sensor means from the store."""
    return _build_matrix(FleetDataset(spark, data_dir), STORED_MEANS, "store")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the decision tree, and report its holdout metrics."""
    return _train(FleetDataset(spark, data_dir)).metrics


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix line's split assignment and the reloaded model's prediction."""
    predictions = _train(FleetDataset(spark, data_dir)).predictions
    return predictions.select("line_id", "label", "role", "risk", "prediction")


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent aircraft-days with the saved model, using sensor means from the raw files."""
    return _score(FleetDataset(spark, data_dir), FILES, "files")


def score_flights_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent aircraft-days with the saved model, using sensor means from the store."""
    return _score(FleetDataset(spark, data_dir), STORED_MEANS, "store")


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingest, build the matrix, train, and score with the new model."""
    fleet = FleetDataset(spark, data_dir)
    return all_stages.run_all(
        spark,
        files=fleet.source(FILES),
        utilization=fleet.source(UTILIZATION),
        maintenance=fleet.source(MAINTENANCE),
        output=scratch_folder(spark, "stages"),
        run_id="first",
    )


def _build_matrix(fleet: FleetDataset, sensors: str, sensor_mode: str) -> DataFrame:
    return matrix.build_matrix(
        fleet.spark,
        utilization=fleet.source(UTILIZATION),
        maintenance=fleet.source(MAINTENANCE),
        sensors=fleet.source(sensors),
        sensor_mode=sensor_mode,
        output=scratch_folder(fleet.spark, "matrix"),
    )


def _train(fleet: FleetDataset) -> train.TrainingRun:
    model_dir = scratch_folder(fleet.spark, "model")
    return train.train(fleet.spark, fleet.source(MATRIX_LINES), model_dir)


def _score(fleet: FleetDataset, sensors: str, sensor_mode: str) -> DataFrame:
    return score.score(
        fleet.spark,
        utilization=fleet.source(UTILIZATION),
        sensors=fleet.source(sensors),
        sensor_mode=sensor_mode,
        model=fleet.source(SAVED_TREE),
        output=scratch_folder(fleet.spark, "scores"),
    )
