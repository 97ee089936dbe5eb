"""Tree diagnostics: explanations, calibration, threshold curves and feature importance."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.numbers import safe_divide, sum_or_zero
from hangarcast.learning.tree import DecisionTree
from hangarcast.learning.trials import aggregate_weighted_cells
from hangarcast.runtime import create_literal_table

EFFECT_COLUMNS = {
    "flight_hours": "hours_effect",
    "flight_cycles": "cycles_effect",
    "delayed_minutes": "delay_effect",
    "sensor_avg": "sensor_effect",
}


def build_leaf_table(spark: SparkSession, tree: DecisionTree) -> DataFrame:
    """Return one row per leaf with its decision path, risk and per-feature risk contributions."""
    rows = []
    for leaf in tree.leaves:
        path = tree.path_to(leaf)
        deltas = [
            (parent.feature, child.risk - parent.risk)
            for parent, child in pairwise(path)
        ]
        effects = (
            sum((delta for f, delta in deltas if f == name), 0.0)
            for name in tree.features
        )
        rows.append(
            (
                leaf.node_id,
                leaf.prediction,
                [n.node_id for n in path],
                leaf.risk,
                *effects,
            )
        )
    schema = "node_id bigint, prediction double, path array<bigint>, risk double, "
    schema += ", ".join(f"{EFFECT_COLUMNS[name]} double" for name in tree.features)
    return create_literal_table(spark, rows, schema)


def explain(rows: DataFrame, tree: DecisionTree) -> DataFrame:
    """Return each complete row's decision path and per-feature risk contributions."""
    explained_df = _join_leaf_table(rows.withColumn("node_id", tree.leaf_id()), tree)
    return explained_df.select(
        *AIRCRAFT_DAY_KEY, "path", "risk", *map(EFFECT_COLUMNS.get, tree.features)
    )


def compute_calibration(labelled: DataFrame, tree: DecisionTree) -> DataFrame:
    """Compare each leaf's predicted risk with the observed positive rate of its rows."""
    leaf_counts = labelled.groupBy(tree.leaf_id().alias("node_id")).agg(
        count("*").alias("scored_rows"), F.sum("label").alias("positive_rows")
    )
    return (
        build_leaf_table(labelled.sparkSession, tree)
        .select("node_id", col("risk").alias("stated_risk"))
        .join(leaf_counts, "node_id", "left")
        .fillna(0, ["scored_rows", "positive_rows"])
        .withColumn("observed_risk", safe_divide("positive_rows", "scored_rows"))
    )


def compute_threshold_curve(labelled: DataFrame, tree: DecisionTree) -> DataFrame:
    """Compute ROC and precision-recall points, with each distinct risk as an inclusive threshold.

    The unpartitioned windows are safe because they process at most one row per leaf.
    """
    counts_by_risk = labelled.groupBy(tree.risk().alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    desc_window = Window.orderBy(desc("threshold"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(desc_window)
    fp = F.sum("negatives").over(desc_window)
    return counts_by_risk.select(
        row_number().over(desc_window).alias("position"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, F.sum("positives").over(full_window)).alias("recall"),
        safe_divide(fp, F.sum("negatives").over(full_window)).alias("false_alarm_rate"),
        safe_divide(tp, tp + fp).alias("positive_precision"),
    )


def compute_permutation_importance(
    labelled: DataFrame, tree: DecisionTree
) -> DataFrame:
    """Compute each feature's exact mean accuracy drop over all permutations of its values.

    After a permutation, a row reaches a leaf if both its other features and its permuted value
    satisfy the leaf's conditions. These are independent, so a leaf's expected correct count is
    the number of rows matching its label and other features, times the fraction of all rows
    matching on the permuted feature. Only counts are needed; rows are never permuted or paired.
    """

    def reachable_leaves(feature: str, scope: str, features: set[str]) -> Column:
        leaf_ids = tree.leaves_allowed_by(features).alias("leaves")
        return struct(lit(feature).alias("feature"), lit(scope).alias("by"), leaf_ids)

    leaf_structs = [
        reachable_leaves(feature, scope, features)
        for feature in tree.features
        for scope, features in (
            ("all", set(tree.features)),
            ("others", set(tree.features) - {feature}),
            ("value", {feature}),
        )
    ]
    is_correct = col("label") == col("prediction")

    def weighted_count(scope: str, condition: Column | bool = True) -> Column:
        row_count = sum_or_zero(when((col("by") == scope) & condition, col("weight")))
        return row_count.cast("decimal(18,0)")

    leaf_counts = (
        aggregate_weighted_cells(labelled, tree.features)
        .select("label", "weight", inline(array(*leaf_structs)))
        .withColumn("node_id", explode("leaves"))
        .transform(_join_leaf_table, tree)
        .groupBy("feature", "node_id")
        .agg(
            weighted_count("all").alias("rows"),
            weighted_count("all", is_correct).alias("right"),
            (weighted_count("others", is_correct) * weighted_count("value")).alias(
                "right_pairs"
            ),
        )
    )
    total, correct = F.sum("rows"), F.sum("right")
    # Subtract before casting to double so a feature unused by any split scores exactly 0.
    accuracy_drop = (correct * total - F.sum("right_pairs")).cast("double") / (
        total * total
    ).cast("double")
    base_accuracy = correct.cast("double") / total.cast("double")
    rank_window = Window.orderBy(desc("importance"), "feature")
    return (
        leaf_counts.groupBy("feature")
        .agg(
            base_accuracy.alias("base_accuracy"),
            (base_accuracy - accuracy_drop).alias("shuffled_accuracy"),
            accuracy_drop.alias("importance"),
        )
        .withColumn("position", row_number().over(rank_window))
    )


def _join_leaf_table(rows: DataFrame, tree: DecisionTree) -> DataFrame:
    # Safe to broadcast: tree size does not scale with the data and was validated on load.
    return rows.join(
        broadcast(build_leaf_table(rows.sparkSession, tree)), "node_id", "left"
    )
