"""Test the tree's column expressions against a Python reference traversal and Spark ML."""

import random
from collections import Counter
from itertools import count, product
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from hangarcast.defaults import FEATURES
from hangarcast.learning import tree as tree_module
from hangarcast.learning.diagnostics import explain, compute_permutation_importance
from hangarcast.learning.settings import TreeSettings
from hangarcast.learning.spark_ml import fit_pipeline, tree_of_pipeline
from hangarcast.learning.tree import DecisionTree, Node
from hangarcast.plans import monitoring
from hangarcast.plans.fleet import FleetDataset
from hangarcast.runtime import create_literal_table
from hangarcast.sources import SparkTreeFolder
from tests.brute_force import trace_decision_path
from tests.compare import assert_same_rows

POINTS_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
GRID = list(product([0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 9.0], repeat=3))


def make_random_tree(seed, depth, features=(1, 2, 3)):
    rng = random.Random(seed)
    ids = count(100, 7)
    nodes = []

    def build_subtree(level):
        node = Node(next(ids), negatives=rng.randint(1, 3), positives=rng.randint(0, 4))
        if level < depth and (level < 2 or rng.random() < 0.8):
            node = node._replace(
                left_id=build_subtree(level + 1),
                right_id=build_subtree(level + 1),
                feature_index=rng.choice(features),
                threshold=float(rng.randint(0, 5)),
                left_values=rng.choice([(), (), (1.0,), (0.0, 2.0, 5.0)]),
            )
        nodes.append(node)
        return node.node_id

    build_subtree(0)
    return DecisionTree(nodes)


@pytest.mark.parametrize(("seed", "depth"), [(1, 0), (2, 3), (3, 9)])
def test_leaf_ids_and_predictions_match_reference_traversal(spark, seed, depth):
    tree = DecisionTree.from_table(make_random_tree(seed, depth).to_table(spark))
    actual = (
        create_literal_table(spark, GRID, POINTS_SCHEMA)
        .select(tree.leaf_id(), tree.prediction())
        .collect()
    )
    leaves = [trace_decision_path(tree, point)[-1] for point in GRID]
    assert actual == [
        (leaf.node_id, float(leaf.positives > leaf.negatives)) for leaf in leaves
    ]


def test_leaf_id_handles_very_deep_tree(spark):
    depth = 1200
    split_nodes = [
        Node(2 * i, 2 * i + 1, 2 * i + 2, 1, float(i), negatives=1)
        for i in range(depth)
    ]
    leaves = [
        Node(node_id, negatives=1) for node_id in [*range(1, 2 * depth, 2), 2 * depth]
    ]
    df = spark.range(0, depth + 1, 400).select(
        *(col("id").alias(name) for name in FEATURES)
    )
    actual_df = df.select(DecisionTree(split_nodes + leaves).leaf_id())
    assert_same_rows(actual_df, [(1,), (801,), (1601,), (2400,)])


def test_null_feature_yields_null_prediction(spark):
    df = create_literal_table(spark, [(1.0, None, 1.0)], POINTS_SCHEMA)
    assert make_random_tree(2, 3, features=[1]).predict(df).first().prediction is None


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [Node(0, 1, 2, 1), Node(1)],
        [Node(0, 1, 1, 1), Node(1)],
        [Node(0, 1, 0, 1), Node(1)],
        [Node(0, 1, 2, 9), Node(1), Node(2)],
    ],
    ids=["empty", "missing child", "shared child", "cycle", "unknown feature"],
)
def test_rejects_invalid_node_table(nodes):
    with pytest.raises(ValueError):
        DecisionTree(nodes)


def test_node_with_dangling_child_ids_loads_as_leaf(spark):
    rows = [Node(5, 6, 7, 1), Node(6, 4, 4, 2), Node(7)]
    tree = DecisionTree.from_table(
        create_literal_table(spark, rows, tree_module.NODE_TABLE)
    )
    assert [leaf.node_id for leaf in tree.leaves] == [6, 7]


def test_rejects_node_table_exceeding_max_nodes(spark, monkeypatch):
    monkeypatch.setattr(tree_module, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="more than 5 nodes"):
        DecisionTree.from_table(make_random_tree(2, 3).to_table(spark))


@pytest.mark.parametrize("risky_cycles", [(2,), (1, 4), (1, 3, 5), (1, 2, 3, 5)])
def test_predictions_match_spark_ml_on_unseen_values(spark, risky_cycles):
    grid_df = create_literal_table(spark, GRID, POINTS_SCHEMA)
    label = col("flight_cycles").isin(*risky_cycles) & (col("flight_hours") > 2)
    seen_df = grid_df.filter(
        "flight_cycles BETWEEN 1 AND 5 AND delayed_minutes = 0"
    ).coalesce(1)
    training_df = seen_df.withColumns({"label": label.cast("int"), "weight": lit(3)})
    pipeline = fit_pipeline(training_df, TreeSettings())
    tree = tree_of_pipeline(pipeline)
    assert any(node.left_values for node in tree.nodes.values())
    assert tree.root.negatives + tree.root.positives == 3 * 35
    assert tree.predict(training_df).filter("label != prediction").isEmpty()
    assert_same_rows(
        tree.predict(grid_df),
        pipeline.transform(grid_df).select(*FEATURES, "prediction"),
    )


def test_loads_spark_ml_tree_saved_without_pipeline(spark, tmp_path):
    label = (col("delayed_minutes") > 3).cast("double")
    training_df = create_literal_table(spark, GRID, POINTS_SCHEMA).withColumns(
        {"label": label, "weight": lit(1)}
    )
    fit_pipeline(training_df, TreeSettings()).stages[-1].save(f"{tmp_path}/tree")
    tree = DecisionTree.from_table(SparkTreeFolder(f"{tmp_path}/tree").read(spark))
    assert tree.predict(training_df).filter("label != prediction").isEmpty()


def test_truncated_tree_matches_shallow_tree_predictions(spark, small_fleet):
    training_df = FleetDataset(spark, small_fleet).lines().withColumn("weight", lit(1))
    pipelines = (
        fit_pipeline(training_df, TreeSettings(max_depth=depth)) for depth in (6, 3)
    )
    deep_tree, shallow_tree = map(tree_of_pipeline, pipelines)
    assert len(deep_tree.nodes) > len(shallow_tree.nodes)
    assert_same_rows(
        deep_tree.cut_at(3).predict(training_df), shallow_tree.predict(training_df)
    )


def brute_force_feature_importance(tree, rows):
    def is_correct(row, index, value):
        return (
            trace_decision_path(tree, [*row[:index], value, *row[index + 1 :]])[
                -1
            ].prediction
            == row[-1]
        )

    ranking = []
    for index, feature in enumerate(FEATURES):
        value_counts = Counter(row[index] for row in rows)
        base_accuracy = fmean(is_correct(row, index, row[index]) for row in rows)
        correct_pairs = sum(
            value_counts[x]
            for row, x in product(rows, value_counts)
            if is_correct(row, index, x)
        )
        permuted_accuracy = correct_pairs / len(rows) ** 2
        ranking.append(
            (
                feature,
                base_accuracy,
                permuted_accuracy,
                base_accuracy - permuted_accuracy,
            )
        )
    ranking.sort(key=lambda row: (-row[3], row[0]))
    return [(*row, rank) for rank, row in enumerate(ranking, start=1)]


@pytest.mark.parametrize("features", [(1, 2, 3), (3,)])
def test_importance_is_exact_and_zero_for_unused_features(spark, features):
    rng = random.Random(5)
    tree = make_random_tree(7, 5, features)
    points = rng.choices(GRID, k=60)
    rows = [
        (*point, int(trace_decision_path(tree, point)[-1].risk + rng.random() > 1))
        for point in points
    ]
    actual_df = compute_permutation_importance(
        create_literal_table(spark, rows, f"{POINTS_SCHEMA}, label int"), tree
    )
    assert_same_rows(actual_df, brute_force_feature_importance(tree, rows))
    assert sum(row.importance == 0 for row in actual_df.collect()) == len(
        FEATURES
    ) - len(features)


def test_saved_model_importance_matches_brute_force(spark, odd_fleet, empty_fleet):
    fleet = FleetDataset(spark, odd_fleet)
    rows = [tuple(row) for row in fleet.lines().select(*FEATURES, "label").collect()]
    expected = brute_force_feature_importance(fleet.tree(), rows)
    assert_same_rows(monitoring.rank_feature_importance(spark, odd_fleet), expected)
    assert monitoring.rank_feature_importance(spark, empty_fleet).collect() == []


def test_diagnostics_support_splits_on_sensor_feature(spark):
    leaves = [Node(1, negatives=9, positives=1), Node(2, negatives=1, positives=9)]
    tree = DecisionTree([Node(0, 1, 2, 4, 50.0, (), 10, 10), *leaves])
    schema = (
        f"aircraft_id string, day date, {POINTS_SCHEMA}, sensor_avg double, label int"
    )
    rows = [
        ("ZZ-ODD", None, 5.0, 2.0, 0.0, 40.0 + 20 * label, label) for label in (0, 1)
    ]
    df = create_literal_table(spark, rows, schema)
    importance_df = compute_permutation_importance(df, tree).select(
        "feature", "base_accuracy", "importance"
    )
    assert_same_rows(
        importance_df,
        [*((name, 1.0, 0.0) for name in FEATURES), ("sensor_avg", 1.0, 0.5)],
    )
    effects_df = explain(df, tree).select("risk", "hours_effect", "sensor_effect")
    assert_same_rows(effects_df, [(0.1, 0.0, -0.4), (0.9, 0.0, 0.4)])
