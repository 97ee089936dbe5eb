"""Save and load decision trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession

from hangarcast.learning.spark_ml import tree_from_spark_model
from hangarcast.learning.tree import DecisionTree
from hangarcast.runtime import write_table
from hangarcast.sources.versions import resolve_current_path

NODES = "nodes"
SPARK_ML = "spark_ml"


@dataclass(frozen=True)
class SavedModel:
    """Source for a model saved by a training job."""

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the node table of the current model version."""
        return spark.read.parquet(resolve_current_path(spark, self.location, NODES))

    def load_pipeline(self, spark: SparkSession) -> PipelineModel:
        """Load the current model as a Spark ML pipeline: assembler, category indexer and tree."""
        return PipelineModel.load(resolve_current_path(spark, self.location, SPARK_ML))


@dataclass(frozen=True)
class SparkTreeFolder:
    """Source for a standalone Spark ML decision tree that was saved externally.

    The directory contains no category mappings, so the tree is applied to raw feature values.
    This is correct only if no feature was encoded for training.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Load the tree and return its node table."""
        return tree_from_spark_model(
            DecisionTreeClassificationModel.load(self.path)
        ).to_table(spark)


def save_tree(spark: SparkSession, tree: DecisionTree, path: str) -> DecisionTree:
    """Write a tree's node table to a new directory, then reload, verify and return the tree."""
    reloaded = DecisionTree.from_table(
        write_table(tree.to_table(spark).coalesce(1), path)
    )
    if reloaded.nodes != tree.nodes:
        raise RuntimeError(
            f"The model read back from {path} is not the one that was saved"
        )
    return reloaded
