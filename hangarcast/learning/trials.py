"""Rebalance, fit and evaluate any number of trees in two passes over the data.

The first pass counts the classes in each trial's training set. The second aggregates the rows
into *cells*: distinct feature combinations with per-trial fit and test counts for each class.
Weighted cells represent their rows losslessly. Hours, cycles and delay have low cardinality, so
Spark ML's many passes run over a table whose size stays bounded as the fleet grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, struct

from hangarcast.functions.numbers import sum_or_zero
from hangarcast.learning.metrics import ConfusionMatrix, confusion_counts
from hangarcast.learning.sampling import (
    LINE_ID,
    is_holdout,
    is_sampled,
    negative_sampling_rate,
)
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.learning.spark_ml import fit_pipeline, tree_of_pipeline
from hangarcast.learning.tree import DecisionTree
from hangarcast.operators.columns import require_columns
from hangarcast.runtime import materialize, run_concurrently

CELLS_PER_TASK = 10_000
MAX_FIT_TASKS = 10_000


class MissingClassError(ValueError):
    """Raised when the training set does not contain both classes."""

    def __init__(self, positives: int, negatives: int) -> None:
        super().__init__(
            f"Training needs both classes, but has {positives} rows with label 1 "
            f"and {negatives} with label 0"
        )


@dataclass(frozen=True, eq=False)
class Trial:
    """The train and test filters, settings and label column for fitting one tree."""

    trains_on: Column
    tests_on: Column
    settings: TreeSettings = DEFAULT_TREE_SETTINGS
    label: str = "label"

    @classmethod
    def with_holdout(
        cls,
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
        split_by: Sequence[str] = LINE_ID,
        label_col: str = "label",
    ) -> Trial:
        """Create a standard trial that tests on a random holdout and trains on the rest."""
        in_holdout = is_holdout(settings, split_by)
        return cls(~in_holdout, in_holdout, settings, label_col)


@dataclass(frozen=True, eq=False)
class TrialResult:
    """The result of a trial. The last three fields are None if a class was missing."""

    total_rows: int
    total_positives: int
    train_negatives: int
    fit_positives: int
    fit_negatives: int
    is_fitted_row: Column
    test_cells: DataFrame
    pipeline: PipelineModel | None = None
    tree: DecisionTree | None = None
    confusion: ConfusionMatrix | None = None

    def require_model(self) -> TrialResult:
        """Return this result, or raise ``MissingClassError`` if no model was fitted."""
        if self.tree is None:
            raise MissingClassError(self.fit_positives, self.train_negatives)
        return self


def run_trials(
    df: DataFrame, trials: Sequence[Trial], id_cols: Sequence[str] = LINE_ID
) -> list[TrialResult]:
    """Rebalance, fit and evaluate each trial. ``df`` is scanned twice, so materialize it first.

    Test rows are never rebalanced and never leak into the model.
    """
    if not trials:
        return []
    features = dict.fromkeys(
        name for trial in trials for name in trial.settings.features
    )
    require_columns(df, features, "training data")
    class_counts = df.agg(*map(_class_counts, trials)).first()
    fit_filters = [
        trial.trains_on
        & is_sampled(
            col(trial.label),
            negative_sampling_rate(
                counts.train_positives, counts.train_rows, trial.settings.balance_factor
            ),
            trial.settings,
            id_cols,
        )
        for trial, counts in zip(trials, class_counts)
    ]
    trial_cols = [f"trial_{i}" for i in range(len(trials))]
    agg_exprs = (
        _fit_test_label_counts(*pair).alias(name)
        for name, pair in zip(trial_cols, zip(trials, fit_filters))
    )
    cells_df = materialize(df.groupBy(*features).agg(*agg_exprs))
    fit_sizes = cells_df.agg(*map(_fit_size, trial_cols)).first()

    def fit_and_evaluate(i: int) -> TrialResult:
        settings = trials[i].settings
        counts = class_counts[i]
        fit_size = fit_sizes[i]
        result = TrialResult(
            total_rows=counts.rows,
            total_positives=counts.positives,
            train_negatives=counts.train_rows - counts.train_positives,
            fit_positives=counts.train_positives,
            fit_negatives=fit_size.negatives,
            is_fitted_row=fit_filters[i],
            test_cells=_explode_label_counts(cells_df, f"{trial_cols[i]}.test"),
        )
        if not (result.fit_positives and result.train_negatives):
            return result
        train_df = _explode_label_counts(cells_df, f"{trial_cols[i]}.fit")
        pipeline = fit_pipeline(
            repartition_deterministically(train_df, settings.features, fit_size.cells),
            settings,
        )
        tree = tree_of_pipeline(pipeline)
        confusion = evaluate_tree(tree, result.test_cells)
        return replace(result, pipeline=pipeline, tree=tree, confusion=confusion)

    return run_concurrently(df.sparkSession, fit_and_evaluate, range(len(trials)))


def evaluate_tree(tree: DecisionTree, cells_df: DataFrame) -> ConfusionMatrix:
    """Compute a tree's confusion matrix on a trial result's ``test_cells``."""
    return ConfusionMatrix(
        *confusion_counts(tree.predict(cells_df), weight="weight").first()
    )


def aggregate_weighted_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Group by features and label, with each group's row count as ``weight``."""
    return df.groupBy(*features, "label").agg(count("*").alias("weight"))


def repartition_deterministically(
    cells_df: DataFrame, features: Sequence[str], cell_count: int
) -> DataFrame:
    """Partition and sort weighted cells so that their layout depends only on their content.

    Spark ML samples by row position to choose bin boundaries, so a seed alone does not make a fit
    reproducible.
    """
    num_partitions = min(math.ceil(cell_count / CELLS_PER_TASK), MAX_FIT_TASKS)
    return (
        cells_df.repartition(num_partitions, *features)
        .groupBy(*features, "label")
        .agg(F.sum("weight").alias("weight"))
        .sortWithinPartitions(*features, "label")
    )


def _class_counts(trial: Trial) -> Column:
    is_positive = col(trial.label) == 1
    return struct(
        count("*").alias("rows"),
        count_if(is_positive).alias("positives"),
        count_if(trial.trains_on).alias("train_rows"),
        count_if(trial.trains_on & is_positive).alias("train_positives"),
    )


def _fit_test_label_counts(trial: Trial, fit_filter: Column) -> Column:
    def count_by_label(condition: Column) -> Column:
        return array(*(count_if(condition & (col(trial.label) == y)) for y in (0, 1)))

    return struct(
        count_by_label(fit_filter).alias("fit"),
        count_by_label(trial.tests_on).alias("test"),
    )


def _fit_size(name: str) -> Column:
    negatives, positives = (col(f"{name}.fit")[label] for label in (0, 1))
    return struct(
        sum_or_zero(negatives).alias("negatives"),
        count_if(negatives + positives > 0).alias("cells"),
    )


def _explode_label_counts(cells_df: DataFrame, counts_col: str) -> DataFrame:
    return cells_df.select("*", posexplode(counts_col).alias("label", "weight")).filter(
        "weight > 0"
    )
