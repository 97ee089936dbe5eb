"""Benchmark models for the decision tree: logistic regression and random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, greatest, least, lit, when

from hangarcast.defaults import FEATURES, SEED
from hangarcast.functions.numbers import sum_or_zero
from hangarcast.learning.spark_ml import build_assembler
from hangarcast.learning.trials import (
    MissingClassError,
    repartition_deterministically,
    aggregate_weighted_cells,
)
from hangarcast.runtime import create_literal_table, materialize


def fit_logistic_coefficients(df: DataFrame) -> DataFrame:
    """Fit an unregularized logistic regression and return one coefficient row per term."""
    cells, counts = _materialize_cells(df)
    coefficients = [None] * (1 + len(FEATURES))
    if counts.rows:
        regression = LogisticRegression(
            weightCol="weight", family="binomial", tol=1e-12
        )
        model = regression.fit(
            build_assembler().transform(
                repartition_deterministically(cells, FEATURES, counts.cells)
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    rows = [
        (*pair, counts.rows) for pair in zip(("intercept", *FEATURES), coefficients)
    ]
    schema = "term string, coefficient double, fit_rows bigint"
    return create_literal_table(df.sparkSession, rows, schema)


def fit_forest(
    df: DataFrame, num_trees: int = 30, max_depth: int = 6, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest that predicts ``risk``, using balanced class weights.

    Regression on the 0/1 label gives the same splits as Gini impurity, but stops Spark ML from
    pruning sibling leaves with the same class and different risks, which ranking depends on.
    """
    cells, counts = _materialize_cells(df)
    negatives = counts.rows - counts.positives
    if not (counts.positives and negatives):
        raise MissingClassError(counts.positives, negatives)
    class_weight = when(col("label") == 1, negatives / counts.positives).otherwise(1.0)
    balanced_df = repartition_deterministically(
        cells, FEATURES, counts.cells
    ).withColumn("weight", col("weight") * class_weight)
    forest = RandomForestRegressor(
        weightCol="weight",
        predictionCol="risk",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="2",
        minWeightFractionPerNode=0.002,
        seed=seed,
    )
    return Pipeline(stages=[build_assembler(), forest]).fit(balanced_df)


def score_with_forest(df: DataFrame, forest: PipelineModel) -> DataFrame:
    """Add the forest's ``risk`` and a ``prediction`` that is 1 where the risk exceeds 0.5."""
    scored_df = forest.transform(df).drop("features")
    # Clamp the risk: floating-point error can push weighted means just outside [0, 1].
    risk = least(greatest("risk", lit(0.0)), lit(1.0))
    return scored_df.withColumns(
        {"risk": risk, "prediction": (risk > 0.5).cast("double")}
    )


def _materialize_cells(df: DataFrame) -> tuple[DataFrame, Row]:
    cells = materialize(aggregate_weighted_cells(df, FEATURES))
    counts = cells.agg(
        count("*").alias("cells"),
        sum_or_zero("weight").alias("rows"),
        sum_or_zero(col("weight") * col("label")).alias("positives"),
    )
    return cells, counts.first()
