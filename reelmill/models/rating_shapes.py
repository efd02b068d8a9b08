"""Clustering of films by the shape of their rating distribution, such as mostly high, mostly low or polarized."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import column
from reelmill.functions.statistics import array_sum
from reelmill.plans.ratings import COUNT_COLUMNS, SCALE
from reelmill.scratch import checkpoint

# An initialization can leave a cluster empty, in which case the next seed is tried.
SEEDS = (1, 2, 3)


def cluster_shapes(
    distribution: DataFrame, num_clusters: int = 5, min_ratings: int = 50
) -> DataFrame:
    """Run k-means on the ten rating proportions of each film in a ``rating_distribution`` with at least ``min_ratings``.

    Returns movie_id, rating_count, cluster_no and the squared ``distance`` to the cluster centroid.
    Clusters are numbered by ascending mean rating.
    """
    counts = F.array(*[F.zeroifnull(column(name)) for name in COUNT_COLUMNS.values()])
    films = checkpoint(
        distribution.withColumn("rating_count", array_sum(counts).cast("bigint"))
        .filter(F.col("rating_count") >= max(min_ratings, 1))
        .select(
            "movie_id",
            "rating_count",
            F.transform(counts, lambda n: n / F.col("rating_count")).alias("shape"),
        )
        .sortWithinPartitions("movie_id")
    )
    if films.isEmpty():
        return films.select(
            "movie_id",
            "rating_count",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    labelled, centroids = _k_means(films, num_clusters)
    labels = sorted(centroids, key=lambda label: math.sumprod(SCALE, centroids[label]))
    cluster_no = (F.array_position(F.lit(labels), F.col("label")) - 1).cast("int")
    centroid = F.lit([centroids[label] for label in labels])[cluster_no]
    distance = array_sum(
        F.zip_with(
            "shape", centroid, lambda proportion, mean: F.pow(proportion - mean, 2)
        )
    )
    return labelled.select(
        "movie_id",
        "rating_count",
        cluster_no.alias("cluster_no"),
        distance.alias("distance"),
    )


def _k_means(
    films: DataFrame, num_clusters: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Return the films with a cluster ``label``, and the centroid of each cluster."""
    points = films.withColumn("features", array_to_vector("shape"))
    centroid = F.array(*[F.avg(F.get("shape", i)) for i in range(len(COUNT_COLUMNS))])
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=40, tol=1e-3, predictionCol="label"
        ).fit(points)
        labelled = model.transform(points)
        centroids = dict(labelled.groupBy("label").agg(centroid).collect())
        if len(centroids) == num_clusters:
            break
    return labelled, centroids
