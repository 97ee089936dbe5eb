"""Confusion matrix counts and derived classification metrics."""

from __future__ import annotations

from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hangarcast.functions.numbers import safe_divide, sum_or_zero

# The (label, prediction) pair for each confusion matrix entry.
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
CONFUSION_COLUMNS = "tp bigint, fp bigint, tn bigint, fn bigint"


class ConfusionMatrix(NamedTuple):
    """Counts of true and false positives and negatives."""

    tp: int
    fp: int
    tn: int
    fn: int

    @property
    def mean_recall(self) -> float | None:
        """Balanced accuracy over the classes present. Always predicting negative scores 0.5."""
        class_counts = [(self.tp, self.fn), (self.tn, self.fp)]
        recalls = [
            correct / (correct + missed)
            for correct, missed in class_counts
            if correct + missed
        ]
        return fmean(recalls) if recalls else None


def confusion_counts(
    predictions: DataFrame, *group_cols: Column | str, weight: str | None = None
) -> DataFrame:
    """Compute confusion counts from ``label`` and ``prediction``, overall or by ``group_cols``."""
    row_weight = col(weight) if weight else lit(1)
    return predictions.groupBy(*group_cols).agg(
        *(
            sum_or_zero(
                when(
                    (col("label") == label) & (col("prediction") == prediction),
                    row_weight,
                )
            ).alias(name)
            for name, (label, prediction) in _OUTCOMES.items()
        )
    )


def with_metrics(counts: DataFrame, *metric_names: str) -> DataFrame:
    """Add the named metrics to confusion counts. A zero denominator gives null."""
    tp, fp, tn, fn = map(col, _OUTCOMES)
    accuracy = safe_divide(tp + tn, tp + fp + tn + fn)
    metrics = {
        "accuracy": accuracy,
        "test_error": 1 - accuracy,
        # Recall weighted by class size equals accuracy, because the class sizes cancel out.
        "weighted_recall": accuracy,
        "positive_recall": safe_divide(tp, tp + fn),
        "positive_precision": safe_divide(tp, tp + fp),
    }
    return counts.withColumns({name: metrics[name] for name in metric_names})
