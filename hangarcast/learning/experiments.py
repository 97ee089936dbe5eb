"""Experiments that fit multiple trees for tuning, feature comparison and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hangarcast.defaults import (
    AIRCRAFT_DAY_KEY,
    FEATURES,
    FEATURES_WITH_SENSOR,
    HORIZON_DAYS,
)
from hangarcast.functions.times import month_start
from hangarcast.learning.metrics import CONFUSION_COLUMNS, ConfusionMatrix, with_metrics
from hangarcast.learning.sampling import assign_fold
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.learning.tree import DecisionTree
from hangarcast.learning.trials import TrialResult, Trial, evaluate_tree, run_trials
from hangarcast.operators.hot_keys import with_surrogate_key
from hangarcast.operators.utilization import filter_complete_rows
from hangarcast.runtime import create_literal_table, materialize, run_concurrently

ROW_ID = ("row_id",)
OUTCOME_COLUMNS = (
    "total_rows bigint, total_positives bigint, fit_positives bigint, fit_negatives bigint, "
    + CONFUSION_COLUMNS
)


def outcome_to_row(result: TrialResult) -> tuple[int, ...]:
    """Return a fitted trial's counts in ``OUTCOME_COLUMNS`` order."""
    fitted = result.require_model()
    counts = (
        fitted.total_rows,
        fitted.total_positives,
        fitted.fit_positives,
        fitted.fit_negatives,
    )
    return (*counts, *fitted.confusion)


def prepare_training_rows(daily_df: DataFrame) -> DataFrame:
    """Materialize the aircraft-day rows that have all features, adding a ``row_id`` sampling key.

    The key excludes the labels, so relabelling a day does not move it to another sample.
    """
    keyed_df = with_surrogate_key(
        filter_complete_rows(daily_df), *ROW_ID, by=[*AIRCRAFT_DAY_KEY, *FEATURES]
    )
    return materialize(keyed_df)


def compare_balance_factors(
    df: DataFrame,
    factors: Sequence[float] = (1.0, 1.7, 3.0, 6.0),
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Return test error and recall for each undersampling factor, using the same holdout set."""
    trials = [
        Trial.with_holdout(replace(settings, balance_factor=factor))
        for factor in factors
    ]
    results = run_trials(df, trials)
    rows = [
        (Decimal(f"{f:.1f}"), *outcome_to_row(result))
        for f, result in zip(factors, results)
    ]
    counts = create_literal_table(
        df.sparkSession, rows, f"factor decimal(3,1), {OUTCOME_COLUMNS}"
    )
    return with_metrics(counts, "test_error", "positive_recall")


def cross_validate_depth(
    df: DataFrame,
    depths: Sequence[int] = (3, 5, 7),
    folds: int = 3,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> tuple[int, DataFrame]:
    """Return the depth with the best mean recall across folds, and results per depth and fold.

    Trees grow greedily from the root, so a shallow tree equals a truncated deeper one. Each fold
    is therefore fitted once, at the maximum depth, and pruned to the other depths.
    """
    fold = assign_fold(folds, settings)
    max_depth_settings = replace(settings, max_depth=max(depths))
    fold_ids = range(1, folds + 1)
    results = run_trials(
        df, [Trial(fold != n, fold == n, max_depth_settings) for n in fold_ids]
    )

    def evaluate_fold(depth: int, fold_id: int) -> ConfusionMatrix:
        result = results[fold_id - 1].require_model()
        return evaluate_tree(result.tree.cut_at(depth), result.test_cells)

    grid = list(product(depths, fold_ids))
    confusion_matrices = dict(
        zip(grid, run_concurrently(df.sparkSession, evaluate_fold, *zip(*grid)))
    )

    def mean_score(depth: int) -> float:
        scores = (confusion_matrices[depth, n].mean_recall for n in fold_ids)
        return fmean(score for score in scores if score is not None)

    best_depth = max(sorted(depths), key=mean_score)
    rows = [
        (
            depth,
            n,
            results[0].total_rows,
            *counts,
            counts.mean_recall,
            depth == best_depth,
        )
        for (depth, n), counts in confusion_matrices.items()
    ]
    schema = (
        f"max_depth int, fold int, total_rows bigint, {CONFUSION_COLUMNS}, "
        "score double, chosen boolean"
    )
    return best_depth, create_literal_table(df.sparkSession, rows, schema)


def compare_sensor_feature(
    matrix: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> tuple[DecisionTree, DataFrame]:
    """Score each matrix row with and without the sensor mean as a feature.

    Both trees are trained on the same rows. The split is by aircraft-day, so duplicates cannot
    leak between the training and holdout sets. Returns the sensor tree and the scored rows.
    """
    prepared_df = prepare_training_rows(matrix)
    feature_sets = {"base": FEATURES, "sensor": FEATURES_WITH_SENSOR}
    trials = [
        Trial.with_holdout(
            replace(settings, features=features), split_by=AIRCRAFT_DAY_KEY
        )
        for features in feature_sets.values()
    ]
    columns = {"role": when(trials[0].tests_on, "holdout").otherwise("train")}
    results = dict(zip(feature_sets, run_trials(prepared_df, trials, ROW_ID)))
    for name, result in results.items():
        columns[f"{name}_prediction"] = result.require_model().tree.prediction()
    return results["sensor"].tree, prepared_df.withColumns(columns).drop(*ROW_ID)


def walk_forward_backtest(
    labelled: DataFrame,
    months: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Score each month with a tree fitted only on earlier data.

    Training data ends a full horizon before the month to prevent label leakage. A month whose
    training data lacks a class gets null predictions.
    """
    prepared_df = prepare_training_rows(labelled)
    month = month_start("day")
    start_dates = sorted({day.replace(day=1) for day in months})
    cutoffs = [start - timedelta(days=horizon_days) for start in start_dates]
    trials = [
        Trial(col("day") <= cutoff, month == start, settings)
        for start, cutoff in zip(start_dates, cutoffs)
    ]
    month_exprs = []
    for start, cutoff, result in zip(
        start_dates, cutoffs, run_trials(prepared_df, trials, ROW_ID)
    ):
        prediction = (
            result.tree.prediction() if result.tree else lit(None).cast("double")
        )
        result_struct = struct(
            lit(cutoff).alias("train_until"), prediction.alias("prediction")
        )
        month_exprs.append(when(month == start, result_struct))
    scored_df = prepared_df.filter(month.isin(start_dates)).withColumn(
        "result", coalesce(*month_exprs)
    )
    return scored_df.select(*labelled.columns, "result.*")
