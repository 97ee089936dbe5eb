"""Jobs that fit a model and publish it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hangarcast.defaults import FEATURES, HORIZON_DAYS, SAMPLE_ROWS
from hangarcast.functions.times import month_start
from hangarcast.jobs.extract import load_matrix
from hangarcast.jobs.output import METRICS, JobOutput, publishing
from hangarcast.learning import experiments
from hangarcast.learning.alternatives import fit_forest, score_with_forest
from hangarcast.learning.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_metrics,
)
from hangarcast.learning.sampling import is_holdout
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings
from hangarcast.learning.tree import DecisionTree, Node
from hangarcast.learning.trials import TrialResult, Trial, run_trials
from hangarcast.operators.events import (
    get_top_failing_subsystems,
    select_unscheduled_events,
)
from hangarcast.operators.labels import (
    DEFAULT_LABEL_RULE,
    LabelRule,
    with_subsystem_labels,
)
from hangarcast.operators.utilization import extract_usage_features
from hangarcast.runtime import create_literal_table, run_concurrently
from hangarcast.sources import Source
from hangarcast.sources.models import NODES, SPARK_ML, save_tree

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The reloaded tree, one row of holdout metrics, and each input row's role and prediction."""

    tree: DecisionTree
    metrics: DataFrame
    predictions: DataFrame


def train(
    spark: SparkSession,
    matrix: Source,
    model: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    *,
    tag: str = "run",
) -> TrainingRun:
    """Split and undersample a LibSVM matrix, then fit, evaluate and publish a tree to ``model``.

    A random split leaks days preceding the same event into both sets, so the metrics are
    optimistic; use ``backtest_months`` for realistic ones. Raises ``MissingClassError``, and
    leaves the previously published model in place, if the training rows lack a class.
    """
    trial = Trial.with_holdout(settings)
    with publishing(spark, model, tag) as out:
        matrix_df = load_matrix(spark, matrix, out)
        (result,) = run_trials(matrix_df, [trial])
        metrics = with_metrics(
            create_literal_table(
                spark, [experiments.outcome_to_row(result)], experiments.OUTCOME_COLUMNS
            ),
            "accuracy",
            "test_error",
            "weighted_recall",
            "positive_recall",
        )
        out.meanwhile(out.write, metrics, METRICS)
        tree = _save_model(spark, result, out)
        role = when(trial.tests_on, "holdout").when(result.is_fitted_row, "fit")
        predictions = tree.score(
            matrix_df.withColumn("role", role.otherwise("dropped"))
        )
        run = TrainingRun(tree, metrics, predictions)
        _log_holdout_metrics(run)
    return run


def _save_model(
    spark: SparkSession, fitted: TrialResult, out: JobOutput
) -> DecisionTree:
    """Save a model as Spark ML stages and as a node table, and return the reloaded tree."""
    out.meanwhile(fitted.require_model().pipeline.save, out.path(SPARK_ML))
    return save_tree(spark, fitted.tree, out.path(NODES))


def _log_holdout_metrics(run: TrainingRun) -> None:
    holdout_df = run.predictions.filter(col("role") == "holdout")
    for row in holdout_df.select("prediction", "label", *FEATURES).take(SAMPLE_ROWS):
        log.info("Sample holdout prediction: %s", row.asDict())
    log.info("Holdout metrics: %s", run.metrics.first().asDict())


def publish_full_tree(
    spark: SparkSession,
    matrix: Source,
    model: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit on all rows without undersampling, then publish and return the node table.

    Node risks equal the observed event rates in the matrix. Single-class input yields one leaf.
    """
    with publishing(spark, model) as out:
        matrix_df = load_matrix(spark, matrix, out)
        (result,) = run_trials(
            matrix_df, [_full_data_trial(replace(settings, balance_factor=None))]
        )
        if not result.total_rows:
            raise ValueError("The matrix has no valid line")
        leaf = Node(0, negatives=result.fit_negatives, positives=result.fit_positives)
        saved_tree = save_tree(
            spark, result.tree or DecisionTree([leaf]), out.path(NODES)
        )
    return saved_tree.to_table(spark)


def train_at_best_depth(
    spark: SparkSession,
    matrix: Source,
    model: str,
    depths: Sequence[int] = (3, 5, 7),
    folds: int = 3,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Cross-validate the depths, publish a tree refitted with the best, and return all scores."""
    with publishing(spark, model) as out:
        matrix_df = load_matrix(spark, matrix, out)
        best_depth, scores = experiments.cross_validate_depth(
            matrix_df, depths, folds, settings
        )
        (refit,) = run_trials(
            matrix_df, [_full_data_trial(replace(settings, max_depth=best_depth))]
        )
        _save_model(spark, refit, out)
    return scores


def train_with_sensor(
    spark: SparkSession,
    matrix: DataFrame,
    model: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish a tree with the sensor mean as an extra feature, compatible with the scoring job.

    ``matrix`` holds the matrix job's keyed rows, since its LibSVM export has no sensor mean.
    Returns those rows with predictions from this tree and a baseline tree, and publishes the
    holdout ``metrics`` of both.
    """
    tree, comparison_df = experiments.compare_sensor_feature(matrix, settings)
    with publishing(spark, model) as out:
        save_tree(spark, tree, out.path(NODES))
        prediction_cols = [
            col(f"{name}_prediction").alias(name) for name in ("base", "sensor")
        ]
        holdout_df = comparison_df.filter(col("role") == "holdout")
        out.report(
            _compute_metrics_by_group(
                holdout_df.unpivot("label", prediction_cols, "model", "prediction"),
                "model",
            )
        )
    return comparison_df


def backtest_months(
    spark: SparkSession,
    labelled: DataFrame,
    months: Sequence[date],
    output: str,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest, publish monthly ``metrics`` and return the predictions."""
    predictions = experiments.walk_forward_backtest(
        labelled, months, horizon_days, settings
    )
    with publishing(spark, output) as out:
        out.report(
            _compute_metrics_by_group(predictions, month_start("day").alias("month"))
        )
    return predictions


def _compute_metrics_by_group(
    predictions: DataFrame, group_col: Column | str
) -> DataFrame:
    counts = confusion_counts(predictions, group_col)
    return with_metrics(counts, "accuracy", "positive_recall", "positive_precision")


def train_forest(
    spark: SparkSession,
    matrix: Source,
    model: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit and publish a random forest, and return each row's role, risk and prediction.

    The holdout split comes from ``settings`` so that it matches the decision tree's.
    """
    in_holdout = is_holdout(settings)
    with publishing(spark, model) as out:
        matrix_df = load_matrix(spark, matrix, out)
        forest = fit_forest(matrix_df.filter(~in_holdout), seed=settings.seed)
        forest.save(out.path(SPARK_ML))
    role = when(in_holdout, "holdout").otherwise("train")
    return score_with_forest(matrix_df.withColumn("role", role), forest)


def train_subsystem_models(
    spark: SparkSession,
    *,
    utilization: Source,
    maintenance: Source,
    models: str,
    count: int = 5,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish a tree for each of the top failing subsystems, and return their holdout counts.

    The subsystem of ``rule`` is ignored. A subsystem whose training rows lack a class gets no
    model and null counts. Use ``subsystem_model_path`` to locate a published model.
    """
    events = select_unscheduled_events(maintenance.read(spark), None, rule.kinds)
    event_counts = dict(get_top_failing_subsystems(events, count).collect())
    results = []
    if event_counts:
        usage = extract_usage_features(utilization.read(spark))
        labelled = with_subsystem_labels(
            usage, events, list(event_counts), rule.horizon_days
        )
        trials = [
            Trial.with_holdout(settings, experiments.ROW_ID, f"label_{idx}")
            for idx in range(len(event_counts))
        ]
        results = run_trials(
            experiments.prepare_training_rows(labelled), trials, experiments.ROW_ID
        )

    def publish_model(subsystem: str, result: TrialResult) -> None:
        with publishing(spark, subsystem_model_path(models, subsystem)) as out:
            _save_model(spark, result, out)

    fitted = {
        name: result for name, result in zip(event_counts, results) if result.tree
    }
    run_concurrently(spark, publish_model, fitted, fitted.values())
    rows = [
        (
            name,
            event_counts[name],
            r.total_rows,
            r.total_positives,
            *(r.confusion or [None] * 4),
        )
        for name, r in zip(event_counts, results)
    ]
    base_schema = (
        "subsystem string, events bigint, total_rows bigint, total_positives bigint"
    )
    return create_literal_table(spark, rows, f"{base_schema}, {CONFUSION_COLUMNS}")


def subsystem_model_path(models: str, subsystem: str) -> str:
    """Return a subsystem's model path. Its code is URL-encoded because it comes from the data."""
    return f"{models}/subsystem-{quote(subsystem, safe='')}"


def _full_data_trial(settings: TreeSettings) -> Trial:
    return Trial(trains_on=lit(True), tests_on=lit(False), settings=settings)
