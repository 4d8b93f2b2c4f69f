"""Nearest-peer search and clustering of countries by spending, income, funding and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import clamp, round_scaled, has_multiple_values
from doseledger.operators.neighbours import find_nearest_neighbours
from doseledger.scratch import checkpoint, materialize
from doseledger.session import run_concurrently

PROFILE_MEASURES = ("per_infant", "gni", "gov_share", "dtp3")
PROFILE_YEARS = range(2018, 2024)
PROFILE_FEATURES = ("spending", "income", "funding", "coverage")


def build_country_profiles(
    mart: DataFrame, years: Sequence[int] = PROFILE_YEARS
) -> DataFrame:
    """Return z-scores of each country's mean `PROFILE_FEATURES`, dropping incomplete profiles."""
    measures = (
        F.ln("per_infant"),
        F.ln("gni"),
        clamp("gov_share", high=1),
        F.col("dtp3"),
    )
    means = materialize(
        mart.filter(F.col("year").isin(*years))
        .groupBy("country_code")
        .agg(
            *(
                F.avg(measure).alias(feature)
                for feature, measure in zip(PROFILE_FEATURES, measures)
            )
        )
        .dropna()
    )
    moments = (
        F.struct(
            F.avg(feature), F.when(has_multiple_values(feature), F.stddev_pop(feature))
        )
        for feature in PROFILE_FEATURES
    )
    z_scores = {
        feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            PROFILE_FEATURES, means.agg(*moments).first()
        )
    }
    return means.withColumns(z_scores)


def find_nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's `k` most similar countries using an exact nearest-neighbour search."""
    neighbours = find_nearest_neighbours(profiles, "country_code", PROFILE_FEATURES, k)
    return neighbours.withColumnRenamed("neighbour", "peer_code")


def _assign_clusters(
    profiles: DataFrame, k: int, restarts: int, n_partitions: int
) -> DataFrame:
    """Add a `prediction` column from the best of several k-means runs."""
    coordinates = F.array(*(round_scaled(feature, 9) for feature in PROFILE_FEATURES))
    if profiles.select(coordinates).distinct().count() <= k:
        return profiles.withColumn("prediction", coordinates)
    # K-means initialisation depends on partitioning and row order, so fix both for reproducibility.
    points = checkpoint(
        profiles.repartition(n_partitions, "country_code")
        .sortWithinPartitions("country_code")
        .withColumn("features", array_to_vector(coordinates))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=0.005).fit(points)

    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        n_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty_clusters, float(f"{model.summary.trainingCost:.9g}")

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(restarts))
    return min(models, key=compute_loss).transform(points)


def cluster_peers(
    profiles: DataFrame, k: int = 5, restarts: int = 4, n_partitions: int = 8
) -> DataFrame:
    """Group countries into `k` clusters, numbered in order of their smallest country code.

    Restarts run concurrently, each on `n_partitions` partitions. The result is deterministic and
    independent of the input partitioning.
    """
    assigned = _assign_clusters(profiles, k, restarts, n_partitions)
    summary = F.struct(
        F.min("country_code").alias("first_code"),
        "prediction",
        F.count("*").alias("cluster_size"),
        *(F.avg(feature).alias(f"mean_{feature}") for feature in PROFILE_FEATURES),
    )
    clusters = (
        assigned.groupBy("prediction")
        .agg(summary.alias("summary"))
        .select(
            F.posexplode(F.sort_array(F.collect_list("summary"))).alias(
                "cluster", "summary"
            )
        )
        .select("cluster", "summary.*")
    )
    squared_dist = F.expr(
        " + ".join(f"pow({name} - mean_{name}, 2)" for name in PROFILE_FEATURES)
    )
    return assigned.join(F.broadcast(clusters), "prediction").select(
        "country_code",
        "cluster",
        "cluster_size",
        F.sqrt(squared_dist).alias("distance"),
    )
