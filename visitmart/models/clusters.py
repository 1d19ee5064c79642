"""K-means clustering of states by seasonality and of visitors by age and length of stay."""

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.codes import MAX_AGE, MAX_STAY_DAYS
from visitmart.operators.visits import count_visits
from visitmart.session import checkpoint_to_shared_folder

Centroids = Sequence[Sequence[float]]

# Squared distances within this tolerance count as a tie, which resolves to the first centroid.
TIE_TOLERANCE = 1e-14
# A fit has converged once no centroid moves further than this in an iteration.
CONVERGENCE_TOLERANCE = 0.002
# K-means can produce an empty cluster. The fit is then retried with a new seed, up to this many attempts in total.
MAX_SEEDS = 20


def cluster_states_by_season(
    visits: DataFrame, num_clusters: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Cluster states by the share of their visits in each calendar month.

    Centroids are initialised from the most visited states, so the clusters and their numbering are reproducible.
    Spark ML's k-means does not accept initial centroids, so each iteration is implemented here as one aggregation.
    """
    shares = [
        F.count_if(F.col("arrival_month") == month) / F.count("*")
        for month in range(1, 13)
    ]
    profiles = checkpoint_to_shared_folder(
        visits.groupBy("state").agg(
            F.count("*").alias("visits"), F.array(*shares).alias("point")
        )
    )
    mean = F.array(*(F.avg(F.col("point")[index]) for index in range(len(shares))))

    centroids = [
        row.point
        for row in profiles.orderBy(F.desc("visits"), "state").take(num_clusters)
    ]
    previous_assignment = F.lit(0)
    assignment = nearest_centroid(centroids)
    for _ in range(max_iterations - 1):
        clusters = (
            profiles.select(
                "point",
                assignment.alias("cluster_no"),
                previous_assignment.alias("previous"),
            )
            .groupBy("cluster_no")
            .agg(
                mean.alias("mean"),
                F.bool_or(F.col("cluster_no") != F.col("previous")).alias("changed"),
            )
            .take(num_clusters)
        )
        if not any(cluster.changed for cluster in clusters):
            break
        for cluster in clusters:
            centroids[cluster.cluster_no - 1] = cluster.mean
        previous_assignment = assignment
        assignment = nearest_centroid(centroids)

    cluster_size = F.count("*").over(Window.partitionBy("cluster_no"))
    return profiles.select(
        "state", "visits", assignment.alias("cluster_no")
    ).withColumn("cluster_size", cluster_size)


def segment_by_age_and_stay(visits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each valid combination of age and length of stay with its ``segment`` and that segment's centroid.

    Visits are clustered on (age / 20, ln(1 + stay)), which puts both features on a similar scale. Visits with the
    same age and stay form one weighted point. Segments are numbered by ascending centroid age.
    """
    is_valid = F.col("age").between(0, MAX_AGE) & F.col("stayed_days").between(
        0, MAX_STAY_DAYS
    )
    point = F.array(F.col("age") / 20, F.log1p("stayed_days"))
    points = checkpoint_to_shared_folder(
        count_visits(visits.filter(is_valid), "age", "stayed_days").withColumn(
            "point", point
        )
    )
    centroids = sorted(_fit_weighted_centroids(points, num_segments))
    centroid = F.try_element_at(_centroids_to_column(centroids), F.col("segment"))
    return points.withColumn("segment", nearest_centroid(centroids)).select(
        "age",
        "stayed_days",
        "visits",
        "segment",
        centroid[0].alias("centre_x"),
        centroid[1].alias("centre_y"),
    )


def _fit_weighted_centroids(points: DataFrame, k: int) -> Centroids:
    """Return the centroids of ``k`` non-empty clusters, or the points themselves if there are at most ``k``."""
    first_points = points.select("point").take(k + 1)
    if len(first_points) <= k:
        return [row.point for row in first_points]
    features = points.sortWithinPartitions("point").select(
        array_to_vector(F.col("point")).alias("features"), "visits"
    )
    for seed in range(MAX_SEEDS):
        model = KMeans(
            k=k, weightCol="visits", seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=1000
        ).fit(features)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ArithmeticError(f"none of {MAX_SEEDS} fits found {k} segments")


def nearest_centroid(centroids: Centroids) -> Column:
    """Return the 1-based index of the centroid nearest to each row's ``point``."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: F.pow(x - y, 2))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(_centroids_to_column(centroids), squared_distance)
    is_nearest = F.transform(
        distances, lambda distance: distance <= F.array_min(distances) + TIE_TOLERANCE
    )
    return F.array_position(is_nearest, True).cast("int")


def _centroids_to_column(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
