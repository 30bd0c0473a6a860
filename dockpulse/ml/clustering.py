"""Cluster stations by their daily utilisation profiles."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.functions.times import hour_of_day
from dockpulse.ml.features import SEED
from dockpulse.operators.reuse import materialise
from dockpulse.operators.utilisation import station_hour_moments
from dockpulse.session import run_concurrently

_HOURS = range(24)
_MAX_ITERATIONS = 300
# Every iteration is a Spark job, so scheduling overhead would dominate with smaller tasks.
_PROFILES_PER_TASK = 20_000

# Rounding keeps floating-point noise from making equal profiles differ.
_PROFILE_DIGITS = 10


def build_daily_profiles(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the ``profile`` and ``hours_seen`` count for each station that has utilisation rates.

    The profile holds the mean rate for each UTC hour of day minus the station's overall mean, so it
    captures the daily pattern rather than the absolute level. Hours without rates are set to 0.
    """
    mean_rate = F.sum("rate_sum") / F.sum("rates")
    profile = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.zeroifnull(
            F.round(
                F.try_element_at("by_hour", hour) - F.col("overall"), _PROFILE_DIGITS
            )
        ),
    )
    return (
        station_hour_moments(readings, listings)
        .filter(F.col("rates") > 0)
        .withColumn("rate_sum", F.col("rates") * F.col("mean_rate"))
        .groupBy(*STATION_KEY, hour_of_day("timestamp").alias("hour"))
        .agg(
            F.sum("rates").alias("rates"),
            F.sum("rate_sum").alias("rate_sum"),
            mean_rate.alias("mean"),
        )
        .groupBy(*STATION_KEY)
        .agg(
            mean_rate.alias("overall"),
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
                "by_hour"
            ),
        )
        .select(
            *STATION_KEY,
            F.size("by_hour").alias("hours_seen"),
            profile.alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Replace each ``profile`` with its k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    assigned = _assign_clusters(materialise(profiles), num_clusters, num_restarts)
    centroids = assigned.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    return (
        assigned.join(F.broadcast(centroids), "cluster")
        .withColumn(
            "distance",
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
        )
        .select(*profiles.drop("profile").columns, "cluster", "distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add ``cluster`` from the best of several k-means runs, since a single run can converge to a poor local optimum."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        cluster_id = (
            F.array_position(
                F.lit(sorted(distinct_profiles)).cast("array<array<double>>"),
                F.col("profile"),
            )
            - 1
        )
        return profiles.withColumn("cluster", cluster_id.cast("int"))

    num_partitions = math.ceil(profiles.count() / _PROFILES_PER_TASK)
    points = profiles.coalesce(num_partitions).withColumn(
        "features", array_to_vector(F.col("profile"))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            predictionCol="cluster", k=num_clusters, maxIter=_MAX_ITERATIONS, seed=seed
        ).fit(points)

    models = run_concurrently(
        profiles.sparkSession, fit, range(SEED, SEED + num_restarts)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
