"""Unsupervised clustering of flights into operating regimes by sensor level and variability."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    hypot,
    lit,
    percentile_approx,
)

from hangarcast.defaults import SEED
from hangarcast.learning.spark_ml import build_assembler
from hangarcast.runtime import materialize, run_concurrently

CLUSTER_FEATURES = ("mean_value", "stddev_value")

# Convergence tolerance for center movement, as a fraction of the 5th-95th percentile spread.
TOLERANCE = 0.002


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_inits: int = 3, seed: int = SEED
) -> DataFrame:
    """Add each flight's k-means ``cluster``, numbered from 0 by ascending sensor level.

    Centers are fitted on the distinct points, weighted by flight count; with no more points than
    clusters, each point is a center. A single initialization can converge to a poor local
    optimum, so several run concurrently and the lowest-cost model is used.
    """
    profiles = materialize(profiles)
    ranges = (
        percentile_approx(name, 0.95) - percentile_approx(name, 0.05)
        for name in CLUSTER_FEATURES
    )
    spread = profiles.agg(hypot(*ranges)).first()[0]
    if spread is None:
        return profiles.withColumn("cluster", lit(0))
    points = materialize(
        profiles.groupBy(*CLUSTER_FEATURES).agg(count("*").alias("weight"))
    )
    centers = points.select(*CLUSTER_FEATURES).take(num_clusters + 1)
    if len(centers) > num_clusters:
        centers = _fit_best_centers(
            points, num_clusters, TOLERANCE * spread, range(seed, seed + num_inits)
        )
    return profiles.withColumn(
        "cluster", _nearest_center_index(sorted(tuple(map(float, c)) for c in centers))
    )


def _fit_best_centers(
    points: DataFrame, num_clusters: int, tolerance: float, seeds: Iterable[int]
) -> list:
    vectors = build_assembler(CLUSTER_FEATURES).transform(points)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, weightCol="weight", maxIter=50, tol=tolerance, seed=seed
        )
        return kmeans.fit(vectors)

    models = run_concurrently(points.sparkSession, fit, seeds)
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_center_index(centers: list[tuple[float, ...]]) -> Column:
    distances = array(
        *(
            hypot(col(CLUSTER_FEATURES[0]) - x, col(CLUSTER_FEATURES[1]) - y)
            for x, y in centers
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
