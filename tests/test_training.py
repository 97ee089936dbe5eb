"""Tests for sampling and the standard training job."""

import logging
import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, concat, regexp_replace, when

from hangarcast.defaults import FEATURES
from hangarcast.jobs import prepare
from hangarcast.jobs.train import publish_full_tree, train
from hangarcast.learning.metrics import ConfusionMatrix, confusion_counts, with_metrics
from hangarcast.learning.sampling import index_labels_by_frequency
from hangarcast.learning.settings import TreeSettings
from hangarcast.learning.tree import DecisionTree
from hangarcast.learning.trials import MissingClassError
from hangarcast.plans import batch, steps, training
from hangarcast.plans.fleet import MATRIX_LINES, FleetDataset
from hangarcast.runtime import create_literal_table
from hangarcast.sources import FileTable, MatrixFolder, SavedModel
from hangarcast.sources.versions import resolve_current_path
from tests.brute_force import mean_recall, trace_decision_path
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def fleet(spark, large_fleet):
    return FleetDataset(spark, large_fleet)


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    return SavedModel(str(tmp_path_factory.mktemp("model")))


@pytest.fixture(scope="module")
def run(spark, fleet, model):
    return train(spark, fleet.source(MATRIX_LINES), model.location)


@pytest.fixture
def matrix(tmp_path):
    def write_matrix(lines, name="matrix"):
        (tmp_path / name).write_text("\n".join(lines))
        return MatrixFolder(str(tmp_path / name))

    return write_matrix


def assert_proportion_close(flags, expected_fraction):
    flags = list(flags)
    assert abs(sum(flags) - expected_fraction * len(flags)) <= 2.5 * math.sqrt(
        len(flags)
    )


def test_split_is_independent_of_label_and_position(spark, fleet):
    rows = sorted(training.split_train_test(spark, fleet.data_dir).collect())
    assert_same_rows(
        [row[:2] for row in rows], fleet.lines().select("line_id", "label")
    )
    for subset in (
        rows,
        rows[:2000],
        rows[::7],
        [row for row in rows if row.label == 1],
    ):
        assert_proportion_close((row.role == "train" for row in subset), 0.7)


def test_balancing_keeps_all_positives_and_undersamples_negatives(
    spark, fleet, tmp_path
):
    rows = prepare.publish_balanced_set(
        spark, fleet.source(MATRIX_LINES), str(tmp_path)
    ).collect()
    sample_rate = 1.7 * fmean(row.label for row in rows)
    assert {row.label: row.keep_chance for row in rows} == pytest.approx(
        {0: sample_rate, 1: 1}
    )
    assert all(row.kept for row in rows if row.label == 1)
    assert_proportion_close((row.kept for row in rows if row.label == 0), sample_rate)
    stored_df = spark.read.parquet(
        resolve_current_path(spark, str(tmp_path), "training_set")
    )
    recomputed_df = training.balance_classes(spark, fleet.data_dir).filter("kept")
    assert_same_rows(stored_df.select("line_id"), recomputed_df.select("line_id"))
    sampled_labels = [row.label for row in rows if row.kept]
    counts = spark.read.parquet(resolve_current_path(spark, str(tmp_path), "metrics"))
    assert_same_rows(
        counts,
        [(len(sampled_labels), sampled_labels.count(1), sampled_labels.count(0))],
    )


def test_labels_are_indexed_by_frequency_with_zero_first_on_ties(spark):
    def rank_labels(*labels):
        ranked_df = index_labels_by_frequency(
            create_literal_table(spark, [(label,) for label in labels], "label int")
        )
        return [row.label for row in ranked_df.orderBy("label_index").collect()]

    assert rank_labels(1, 0) == [0, 1] and rank_labels(1, 1, 0) == [1, 0]


def test_category_codes_index_zero_first_and_are_saved(spark, matrix, tmp_path):
    cycles = [-1, 0, 3, "-0.0", 2, 7]
    source = matrix(f"0 1:{i} 2:{value} 3:{i + 10}" for i, value in enumerate(cycles))
    encoded_df = prepare.publish_category_codes(
        spark, source, f"{tmp_path}/out"
    ).orderBy("hours_indexed")
    assert [row.cycles_indexed for row in encoded_df.collect()] == [1, 0, 3, 0, 2, 4]
    codes = spark.read.parquet(resolve_current_path(spark, f"{tmp_path}/out", "codes"))
    values = [0.0, -1.0, 2.0, 3.0, 7.0]
    assert_same_rows(
        codes, [("flight_cycles", value, code) for code, value in enumerate(values)]
    )


def test_metrics_are_computed_from_confusion_counts(spark):
    pairs = [(0, 0)] * 7 + [(0, 1)] + [(1, 0)] * 3 + [(1, 1)]
    counts = confusion_counts(
        create_literal_table(spark, pairs, "label int, prediction int")
    )
    metrics = with_metrics(counts, "accuracy", "positive_recall", "positive_precision")
    assert_same_rows(metrics, [(1, 1, 7, 3, 2 / 3, 0.25, 0.5)])
    assert ConfusionMatrix(1, 1, 7, 3).mean_recall == (1 / 4 + 7 / 8) / 2
    assert (
        ConfusionMatrix(0, 1, 3, 0).mean_recall == 0.75
        and ConfusionMatrix(0, 0, 0, 0).mean_recall is None
    )


def test_model_meets_holdout_recall_threshold(run):
    holdout = run.predictions.filter("role = 'holdout'").select("label", "prediction")
    assert mean_recall(holdout.collect()) >= 0.68
    assert max(len(run.tree.path_to(leaf)) for leaf in run.tree.leaves) <= 6
    metrics = run.metrics.first()
    evaluator_cls = MulticlassClassificationEvaluator
    for actual, name in [
        (metrics.accuracy, "accuracy"),
        (metrics.weighted_recall, "weightedRecall"),
    ]:
        assert actual == pytest.approx(evaluator_cls(metricName=name).evaluate(holdout))


def test_metrics_and_risk_scores_match_prediction_rows(run):
    rows = run.predictions.collect()
    metrics = run.metrics.first()
    counts = Counter((row.role, row.label) for row in rows)
    assert (counts["fit", 1], counts["fit", 0]) == (
        metrics.fit_positives,
        metrics.fit_negatives,
    )
    assert (counts["holdout", 1], counts["dropped", 1]) == (metrics.tp + metrics.fn, 0)
    assert (metrics.total_rows, metrics.total_positives) == (
        len(rows),
        sum(r.label for r in rows),
    )
    assert_proportion_close((row.role == "holdout" for row in rows), 0.3)
    train_rows = [row for row in rows if row.role != "holdout"]
    sample_rate = 1.7 * fmean(row.label for row in train_rows)
    assert_proportion_close(
        (row.role == "fit" for row in train_rows if row.label == 0), sample_rate
    )

    labels_by_risk = defaultdict(list)
    for row in rows:
        if row.role == "fit":
            labels_by_risk[row.risk].append(row.label)
    assert list(labels_by_risk) == pytest.approx(
        [fmean(ys) for ys in labels_by_risk.values()]
    )


def test_both_saved_formats_match_fitted_model(spark, fleet, model, run):
    assert DecisionTree.from_table(model.read(spark)).nodes == run.tree.nodes
    reloaded_predictions = steps.load_model(spark, fleet.data_dir)
    assert_same_rows(
        reloaded_predictions, run.predictions.select("line_id", "label", "prediction")
    )


def test_model_is_independent_of_partitioning_and_holdout_labels(
    spark, fleet, run, tmp_path
):
    flipped = concat(
        (1 - col("label")).cast("string"), regexp_replace("line", r"^ *\S+", "")
    )
    lines = fleet.table(MATRIX_LINES).join(run.predictions, "line_id")
    line = when(col("role") == "holdout", flipped).otherwise(col("line")).alias("line")
    lines.select("line_id", line).repartition(5, "line").write.parquet(
        f"{tmp_path}/lines"
    )
    flipped_run = train(spark, FileTable(f"{tmp_path}/lines"), f"{tmp_path}/model")
    assert flipped_run.tree.nodes == run.tree.nodes
    assert flipped_run.metrics.first().tp == run.metrics.first().fp


def test_individual_steps_match_training_run(spark, fleet, run):
    def filter_rows(condition):
        return run.predictions.filter(condition).select("line_id", "label", *FEATURES)

    data_dir = fleet.data_dir
    assert_same_rows(steps.union_balanced(spark, data_dir), filter_rows("role = 'fit'"))
    assert_same_rows(
        steps.filter_by_class(spark, data_dir),
        filter_rows("role = 'fit' AND label = 1"),
    )
    negatives = steps.undersample_negatives(spark, data_dir)
    assert_same_rows(negatives, filter_rows("role = 'fit' AND label = 0"))
    labels = [row.label for row in filter_rows("role != 'holdout'").collect()]
    counts = (len(labels), labels.count(1), labels.count(0), 1.7 * fmean(labels))
    assert_same_rows(steps.class_counts(spark, data_dir), [counts])

    tree = run.tree
    holdout = filter_rows("role = 'holdout'").collect()
    accuracy = pytest.approx(
        fmean(
            trace_decision_path(tree, r[2:])[-1].prediction == r.label for r in holdout
        )
    )
    assert (
        run.metrics.first().accuracy == accuracy == run.metrics.first().weighted_recall
    )
    for step in (steps.evaluate_accuracy, steps.evaluate_weighted_recall):
        metrics = step(spark, data_dir)
        assert_same_rows(metrics, run.metrics.select(*metrics.columns))


def test_training_is_deterministic_on_edge_case_data(spark, odd_fleet):
    metrics = batch.train_and_evaluate(spark, odd_fleet)
    holdout = batch.predict_holdout(spark, odd_fleet).filter("role = 'holdout'")
    assert_same_rows(
        confusion_counts(holdout), metrics.select(*ConfusionMatrix._fields)
    )
    root = (
        steps.save_model(spark, odd_fleet)
        .filter("node_id = 0")
        .select("positives", "negatives")
    )
    assert_same_rows(root, metrics.select("fit_positives", "fit_negatives"))


def test_labels_are_not_flipped_when_positives_are_the_majority(
    spark, matrix, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "hangarcast")
    source = matrix(["1 3:60"] * 140 + ["0 3:1"] * 60 + ["broken"])
    run = train(spark, source, f"{tmp_path}/model")
    assert run.predictions.filter("label != prediction OR role = 'dropped'").isEmpty()
    assert_proportion_close(
        (row.role == "holdout" for row in run.predictions.collect()), 0.3
    )
    quarantine_df = spark.read.parquet(
        resolve_current_path(spark, f"{tmp_path}/model", "quarantine/invalid_lines")
    )
    assert [row.line for row in quarantine_df.collect()] == ["broken"]
    assert caplog.text.count("Sample holdout prediction") == 5


@pytest.mark.parametrize("lines", [["0 1:1"] * 30, ["1 1:1"] * 30, ["# nothing"]])
def test_missing_class_raises_and_preserves_saved_model(
    spark, matrix, model, run, lines
):
    with pytest.raises(MissingClassError, match="both classes"):
        train(spark, matrix(lines), model.location)
    assert DecisionTree.from_table(model.read(spark)).nodes == run.tree.nodes


@pytest.mark.parametrize(
    "bad", [{"features": ("x",)}, {"holdout_share": 1}, {"balance_factor": 0}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        TreeSettings(**bad)


def test_full_tree_has_correct_node_counts_and_sufficient_gain(spark, fleet):
    tree = DecisionTree.from_table(training.fit_decision_tree(spark, fleet.data_dir))
    samples = np.array(fleet.lines().select(*FEATURES, "label").collect())
    node_counts = Counter(
        (node.node_id, sample[3])
        for sample in samples
        for node in trace_decision_path(tree, sample)
    )
    assert 7 <= len(tree.nodes) <= 63

    def impurity(negatives, positives):
        return negatives * positives / (negatives + positives)

    def gain(node):
        children = (tree.nodes[node.left_id], tree.nodes[node.right_id])
        return impurity(*node[-2:]) - sum(impurity(*child[-2:]) for child in children)

    for node in tree.nodes.values():
        assert node[-2:] == (node_counts[node.node_id, 0], node_counts[node.node_id, 1])
        assert node.is_leaf or gain(node) > 0

    labels = samples[:, 3].astype(int)
    min_impurity = min(
        sum(
            impurity(*np.bincount(labels[mask], minlength=2))
            for mask in (x <= threshold, x > threshold)
        )
        for x in samples[:, :3].T
        for threshold in np.unique(x)[:-1]
    )
    assert gain(tree.root) >= 0.75 * (impurity(*tree.root[-2:]) - min_impurity)


def test_full_tree_is_single_leaf_for_one_class(spark, matrix, tmp_path):
    nodes = publish_full_tree(spark, matrix(["1 1:1", "1 1:2"]), f"{tmp_path}/model")
    assert nodes.collect() == [(0, -1, -1, 0, 0.0, [], 0, 2)]
