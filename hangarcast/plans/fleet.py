"""Access to a directory of fleet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hangarcast.learning.tree import DecisionTree
from hangarcast.operators.daily_means import compute_daily_means, file_means
from hangarcast.operators.events import select_unscheduled_events
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import assemble_training_matrix
from hangarcast.operators.matrix_lines import parse_lines, select_valid_lines
from hangarcast.operators.utilization import (
    filter_complete_rows,
    raw_usage,
    extract_usage_features,
)
from hangarcast.sources import FileTable

FILES = "sensor_files"
READINGS = "sensor_readings"
STORED_MEANS = "stored_means"
UTILIZATION = "aircraftutilization"
MAINTENANCE = "maintenanceevents"
MATRIX_LINES = "matrix_lines"
SAVED_TREE = "saved_tree"
REGISTER = "fleet_register"


@dataclass(frozen=True)
class FleetDataset:
    """The tables in a data directory and the derived views shared across queries."""

    spark: SparkSession
    data_dir: str

    def source(self, name: str) -> FileTable:
        """Return a table as an input source for a job."""
        return FileTable(f"{self.data_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame, without transformations."""
        return self.source(name).read(self.spark)

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return self.source(name).stream(self.spark, schema)

    def raw_usage(self) -> DataFrame:
        """Return utilization rows with non-null keys and unrounded measures."""
        return raw_usage(self.table(UTILIZATION))

    def usage(self) -> DataFrame:
        """Return the model features for utilization rows with non-null keys."""
        return extract_usage_features(self.table(UTILIZATION))

    def events(self) -> DataFrame:
        """Return the monitored subsystem's unscheduled events."""
        return select_unscheduled_events(self.table(MAINTENANCE))

    def labelled_usage(self) -> DataFrame:
        """Return utilization rows with their features and label."""
        return with_label(self.usage(), self.events())

    def file_means(self) -> DataFrame:
        """Compute daily means from the per-flight files."""
        return file_means(self.table(FILES))

    def live_means(self) -> DataFrame:
        """Compute daily means from the live feed."""
        return compute_daily_means(self.table(READINGS))

    def matrix(self) -> DataFrame:
        """Build the training matrix from the per-flight files."""
        means = self.file_means()
        return assemble_training_matrix(
            self.usage(), means, self.events(), one_mean_per_day=True
        )

    def lines(self) -> DataFrame:
        """Parse the LibSVM matrix and return its valid lines."""
        return select_valid_lines(parse_lines(self.table(MATRIX_LINES)))

    def tree(self) -> DecisionTree:
        """Load the deployed decision tree model."""
        return DecisionTree.from_table(self.table(SAVED_TREE))

    def scored_usage(self) -> DataFrame:
        """Score complete utilization rows with the saved model, adding risk and prediction."""
        return self.tree().score(filter_complete_rows(self.usage()))
