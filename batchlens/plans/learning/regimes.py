"""Unsupervised batch analysis: similarity search, clustering and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exists,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from batchlens.functions.columns import clamp, has_multiple_values
from batchlens.functions.naming import extract_product_code
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.neighbours import find_nearest_neighbours
from batchlens.operators.twins import pivot_by_sensor
from batchlens.plant import SENSORS
from batchlens.runtime import broadcast_if_small, materialize, run_concurrently
from batchlens.schemas import BATCH_KEY
from batchlens.sources.store import TableStore

MEAN_COLUMNS = [f"avg_{sensor}" for sensor in SENSORS]
STDDEV_COLUMNS = [f"stddev_{sensor}" for sensor in SENSORS]

NUM_NEIGHBOURS = 3
NUM_CLUSTERS = 5
CLUSTERING_SEEDS = (1, 2, 3)
# The 99th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 13.28

_SINGULAR_EIGENVALUE = 1e-12


def build_batch_features(batch_readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean and standard deviation for batches that have all four sensors."""
    features = batch_readings.groupBy(*BATCH_KEY).agg(
        *pivot_by_sensor(avg, "avg_{}"), *pivot_by_sensor(stddev_pop, "stddev_{}")
    )
    return materialize(features.dropna(subset=MEAN_COLUMNS))


def with_standardised_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``point``, an array of the columns' z-scores, using 0 for constant columns."""
    stats = df.agg(
        *(
            array(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in columns
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]
    return df.withColumn("point", array(*z_scores))


def find_similar(batches: DataFrame, num_neighbours: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find each batch's nearest neighbours by standardised sensor means and standard deviations."""
    points = with_standardised_features(batches, MEAN_COLUMNS + STDDEV_COLUMNS).select(
        struct(*BATCH_KEY).alias("id"), "point"
    )
    return find_nearest_neighbours(points, num_neighbours).select(
        "id.*",
        col("rank").alias("neighbour_rank"),
        *(col(f"neighbour.{name}").alias(f"neighbour_{name}") for name in BATCH_KEY),
        "distance",
    )


def cluster_batches(batches: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Run k-means on the standardised sensor means, using the lowest-cost fit of several seeds."""
    points = with_standardised_features(batches, MEAN_COLUMNS).withColumn(
        "features", array_to_vector("point")
    )
    if points.where(exists("point", lambda x: x != 0)).isEmpty():
        clustered = points.withColumn("cluster_id", lit(0))
    else:
        k_means = KMeans(k=num_clusters, predictionCol="cluster_id", maxIter=50)
        fits = [
            partial(k_means.fit, points, {k_means.seed: seed})
            for seed in CLUSTERING_SEEDS
        ]
        models = run_concurrently(batches.sparkSession, fits)
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    dims = range(len(MEAN_COLUMNS))
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(col("point")[dim]) for dim in dims)).alias("centre")
    )
    offsets = [col("point")[dim] - col("centre")[dim] for dim in dims]
    # One row per cluster, so always small enough to broadcast.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *BATCH_KEY,
        *MEAN_COLUMNS,
        "cluster_id",
        sqrt(_sum_of_squares(offsets)).alias("distance"),
    )


def score_anomalies(
    batches: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each batch by the squared Mahalanobis distance from its product's sensor means.

    The covariance is pooled over all products. If it is singular, all scores are null.
    """
    batches = batches.withColumn("product", extract_product_code())
    product_means = batches.groupBy("product").agg(
        *(
            clamp(avg(name), F.min(name), F.max(name)).alias(f"usual_{name}")
            for name in MEAN_COLUMNS
        )
    )
    residuals = batches.join(broadcast_if_small(product_means), "product").select(
        *BATCH_KEY,
        *((col(name) - col(f"usual_{name}")).alias(name) for name in MEAN_COLUMNS),
    )
    covariances = residuals.agg(
        *(avg(col(a) * col(b)) for a in MEAN_COLUMNS for b in MEAN_COLUMNS)
    ).first()
    whitening = _whitening_matrix(
        np.array(covariances, dtype=float).reshape(len(MEAN_COLUMNS), -1)
    )
    if whitening is None:
        score = lit(None).cast("double")
    else:
        score = _sum_of_squares(
            [
                sum(col(name) * weight for name, weight in zip(MEAN_COLUMNS, row))
                for row in whitening
            ]
        )
    scored = residuals.select(*BATCH_KEY, score.alias("anomaly_score"))
    return scored.withColumn("is_anomaly", zeroifnull("anomaly_score") > threshold)


def _whitening_matrix(covariance: np.ndarray) -> list[list[float]] | None:
    """Return the whitening matrix, or None if the covariance is singular or not finite."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULAR_EIGENVALUE:
        return None
    return ((eigenvectors / np.sqrt(eigenvalues)).T / stddevs).tolist()


def _sum_of_squares(terms: Sequence[Column]) -> Column:
    return sum(term * term for term in terms)


def _load_batch_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return build_batch_features(get_production_readings(TableStore(spark, table_dir)))


def similar_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the three most similar batches across all units for each production batch.

    Distances are exact, but from about 2,000 batches the search is approximate and may return the
    next nearest batch instead of a true neighbour.
    """
    return find_similar(_load_batch_features(spark, table_dir))


def batch_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster the production batches into five operating regimes.

    ``distance`` is the distance from a batch to its cluster centroid, in standard deviations.
    Cluster IDs are arbitrary.
    """
    return cluster_batches(_load_batch_features(spark, table_dir))


def batch_anomaly_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score batches on their four sensor means and flag multivariate outliers.

    Every batch with all four sensors gets a score. The mean score is 4, and the threshold has an
    expected false positive rate of 1%.
    """
    return score_anomalies(_load_batch_features(spark, table_dir))
