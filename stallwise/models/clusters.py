"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.models.runs import TrainingRun
from stallwise.plans.concurrency import run_concurrently
from stallwise.reports.customers import compute_rfm
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.scratch import materialize

# Grid cell width in standard deviations. Points are binned only for centroid initialisation.
_CELL_WIDTH = 0.1
_SUBDIVISIONS_PER_CELL = 4

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITS = 6

# Stop iterating once no centroid shifts by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.001


def _feature_columns() -> list[Column]:
    """Return the RFM features.

    Order count and spend are long-tailed, so they are log-transformed. Negative spend from refunds
    is clipped to zero.
    """
    spend = F.greatest(F.col("total_spent").cast("double"), F.lit(0.0))
    return [F.col("recency_days").cast("double"), F.log("total_orders"), F.log1p(spend)]


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_feature_columns(), means, scales)
    ]


def _fit_scaler(rfm: DataFrame) -> tuple[list[float], list[float]]:
    """Return the means and scale factors for standardisation; constant features scale to zero."""
    means, stddevs = rfm.agg(
        F.array(*map(F.avg, _feature_columns())),
        F.array(*map(F.stddev_pop, _feature_columns())),
    ).first()
    return [mean or 0.0 for mean in means], [
        1 / stddev if stddev else 0.0 for stddev in stddevs
    ]


def _fit_centroids(rfm: DataFrame, features: list[Column], k: int) -> list[list[float]]:
    """Run Lloyd's algorithm on all customers.

    Each iteration is one scan, and good initial centroids keep the iteration count low.
    """
    centroids, max_shift = _init_centroids(rfm, features, k), math.inf
    while max_shift > _CONVERGENCE_TOLERANCE:
        by_cluster = rfm.groupBy(_nearest_centroid(features, centroids)["cluster_id"])
        means = dict(by_cluster.agg(F.array(*map(F.avg, features))).collect())
        updated = [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        ]
        centroids, max_shift = updated, max(map(math.dist, centroids, updated))
    return sorted(centroids)


def _init_centroids(
    rfm: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Fit initial centroids on a grid whose size depends on feature ranges, not on row count."""
    cells = materialize(
        rfm.groupBy(*(F.floor(feature / _CELL_WIDTH) for feature in features))
        .agg(
            F.array(*map(F.avg, features)).alias("middle"), F.count("*").alias("people")
        )
        .select("middle", "people")
        .orderBy("middle")
    )
    cell_means = [cell.middle for cell in cells.take(k + 1)]
    if len(cell_means) <= k:
        return sorted(cell_means) or [[0.0] * len(features)]

    # MLlib ignores weights when choosing initial centroids, so split dense cells into more rows.
    density = F.col("people") / cells.agg(F.avg("people")).scalar()
    points = materialize(
        cells.withColumn("pieces", F.ceil(density * _SUBDIVISIONS_PER_CELL).cast("int"))
        .withColumn("piece", F.explode(F.array_repeat("middle", "pieces")))
        .select(array_to_vector(F.col("piece")), F.col("people") / F.col("pieces"))
        .toDF("features", "weight")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=0.005).fit(
            points
        )

    models = run_concurrently(rfm.sparkSession, fit_kmeans, range(_NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster_id`."""
    distances = (
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def _assign_clusters(rfm: DataFrame, run: TrainingRun) -> DataFrame:
    """Add the `cluster_id` of the nearest saved centroid and the squared `distance` to it."""
    model = run.load("centres").first()
    nearest = _nearest_centroid(
        _scale_features(model.means, model.scales), model.centres
    )
    return rfm.withColumn("nearest", nearest).select(*rfm.columns, "nearest.*")


def customer_clusters(
    market: Marketplace, run: TrainingRun, num_clusters: int = 4
) -> DataFrame:
    """Fit k-means and assign each customer to a cluster, numbered from the most recently active.

    Saves the scaler parameters and centroids to `run`, with the fraction of variance unexplained
    as the evaluation metric.
    """
    rfm = compute_rfm(market)
    means, scales = _fit_scaler(rfm)
    centroids = _fit_centroids(rfm, _scale_features(means, scales), num_clusters)
    model = {
        "means": F.lit(means),
        "scales": F.lit(scales),
        "centres": F.lit(centroids),
    }
    run.save(
        "centres", run.spark.range(1, numPartitions=1).withColumns(model).drop("id")
    )

    assignments = _assign_clusters(rfm, run)
    total_variance = F.lit(sum(scale > 0 for scale in scales))
    unexplained_share = F.try_divide(F.avg("distance"), total_variance).alias(
        "unexplained_share"
    )
    run.finish(assignments.agg(F.count("*").alias("people"), unexplained_share))
    return assignments.drop("distance")


def score_clusters(market: Marketplace, run: TrainingRun) -> DataFrame:
    """Assign each customer to a cluster using a saved `customer_clusters` run."""
    return _assign_clusters(compute_rfm(market), run).drop("distance")
