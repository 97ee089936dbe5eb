"""Spark ML pipeline stages for the decision tree, and their conversion to a node table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, nullif

from hangarcast.defaults import FEATURES, FEATURES_WITH_SENSOR, MAX_CATEGORIES
from hangarcast.learning.settings import TreeSettings
from hangarcast.learning.tree import DecisionTree, Node
from hangarcast.runtime import create_literal_table

# Maps each categorical feature's vector index to its value-to-code mapping.
CategoryCodes = Mapping[int, Mapping[float, int]]

# Labels are declared, not indexed by frequency, so 1 means an event regardless of class balance.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Information gain below this is floating-point noise, not a better split.
_MIN_GAIN = 1e-12


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build the stage that assembles feature columns into a ``features`` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def build_category_indexer(max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Build the stage that indexes low-cardinality features and accepts unseen values."""
    return VectorIndexer(
        inputCol="features",
        outputCol="coded",
        maxCategories=max_categories,
        handleInvalid="keep",
    )


def fit_pipeline(weighted_df: DataFrame, settings: TreeSettings) -> PipelineModel:
    """Fit the category indexer and a Gini tree on rows of features, ``label`` and ``weight``."""
    tree = DecisionTreeClassifier(
        featuresCol="coded",
        weightCol="weight",
        impurity="gini",
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInfoGain=_MIN_GAIN,
        seed=settings.seed,
    )
    stages = [
        build_assembler(settings.features),
        build_category_indexer(settings.max_categories),
        tree,
    ]
    return Pipeline(stages=stages).fit(
        weighted_df.withMetadata("label", _BINARY_LABEL_METADATA)
    )


def fit_category_codes(
    df: DataFrame, max_categories: int = MAX_CATEGORIES
) -> CategoryCodes:
    """Fit codes for low-cardinality features: 0 first if present, then in ascending order."""
    if df.isEmpty():
        return {}
    return (
        build_category_indexer(max_categories)
        .fit(build_assembler().transform(df))
        .categoryMaps
    )


def encode_feature(name: str, codes: CategoryCodes) -> Column:
    """Return a feature's category code, or null if unseen. Continuous features pass through."""
    category_map = codes.get(FEATURES.index(name))
    if category_map is None:
        return col(name)
    values_by_code = lit(sorted(category_map, key=category_map.get))
    return (nullif(array_position(values_by_code, col(name)), lit(0)) - 1).cast(
        "double"
    )


def category_codes_to_df(spark: SparkSession, codes: CategoryCodes) -> DataFrame:
    """Convert category codes to a DataFrame of ``feature``, ``value`` and ``code``."""
    rows = [
        (FEATURES[idx], *pair)
        for idx, category_map in codes.items()
        for pair in sorted(category_map.items())
    ]
    return create_literal_table(spark, rows, "feature string, value double, code int")


def category_codes_from_df(codes_df: DataFrame) -> CategoryCodes:
    """Load the output of ``category_codes_to_df`` to apply the training encoding to new rows."""
    codes = defaultdict(dict)
    for feature, value, code in codes_df.collect():
        codes[FEATURES.index(feature)][value] = code
    return dict(codes)


def tree_of_pipeline(pipeline: PipelineModel) -> DecisionTree:
    """Extract the tree from a fitted pipeline, decoding category codes to their original values."""
    assembler, indexer, model = pipeline.stages
    return tree_from_spark_model(model, assembler.getInputCols(), indexer.categoryMaps)


def tree_from_spark_model(
    model: DecisionTreeClassificationModel,
    features: Sequence[str] = FEATURES,
    codes: CategoryCodes | None = None,
) -> DecisionTree:
    """Convert a Spark ML tree to a ``DecisionTree``, numbering nodes from 0 in preorder."""
    nodes, node_ids = [], count()

    def add_subtree(java_node: Any) -> int:
        negatives, positives, *_ = (*map(round, java_node.impurityStats().stats()), 0)
        node = Node(next(node_ids), negatives=negatives, positives=positives)
        if java_node.numDescendants() > 0:
            split = java_node.split()
            vector_index = split.featureIndex()
            children = [java_node.leftChild(), java_node.rightChild()]
            if split.getClass().getSimpleName() == "ContinuousSplit":
                node = node._replace(threshold=split.threshold())
            else:
                values, is_left = _get_split_categories(
                    split, (codes or {}).get(vector_index)
                )
                node = node._replace(left_values=values)
                children = children if is_left else children[::-1]
            left_id, right_id = map(add_subtree, children)
            feature_index = FEATURES_WITH_SENSOR.index(features[vector_index]) + 1
            node = node._replace(
                left_id=left_id, right_id=right_id, feature_index=feature_index
            )
        nodes.append(node)
        return node.node_id

    # The Python model does not expose its nodes, so they are read from the JVM model it wraps.
    add_subtree(model._java_obj.rootNode())
    return DecisionTree(nodes)


def _get_split_categories(
    split: Any, category_map: Mapping[float, int] | None
) -> tuple[tuple[float, ...], bool]:
    """Return the category values Spark ML tests for at a split, and whether they go left.

    Spark ML tests the smaller category set and routes all other values to the opposite child. A
    node table does the same with ``left_values``, so both agree even on values unseen in training.
    """
    left = set(split.leftCategories())
    right = set(split.rightCategories())
    is_left = len(left) <= len(right)
    categories = left if is_left else right
    if category_map is not None:
        categories = {
            value for value, code in category_map.items() if code in categories
        }
    return tuple(sorted(categories)), is_left
