"""Cluster users by their hourly activity profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import LOCAL_ZONE, utc_to_local
from coursetrail.storage.scratch import materialize

_HOURS = range(24)
_BLOCK_HOURS = 6

Centroids = dict[int, list[float]]


def cluster_activity_rhythms(
    logs: DataFrame,
    zone: str = LOCAL_ZONE,
    min_rows: int = 20,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster users with k-means on their fraction of requests in each local hour.

    Clusters are initialized from each user's busiest period: night, morning, afternoon or evening.
    This makes the result deterministic and interpretable, and never worse than that baseline, as
    the error cannot increase. Each iteration collects only the four centroids to the driver.
    Iteration stops once the relative decrease in error is at most ``tolerance``.
    """
    profiles = materialize(
        _build_hourly_profiles(logs, zone).where(f"log_rows >= {min_rows}")
    )
    clustered = profiles.withColumn("cluster", col("busiest_block"))
    centroids, error = _compute_centroids(clustered)
    while True:
        clustered = profiles.withColumn(
            "cluster", array_min(_centroid_distances(centroids))["cluster"]
        )
        previous_error = error
        centroids, error = _compute_centroids(clustered)
        if previous_error - error <= tolerance * abs(previous_error):
            break
    distance_sql = (
        "filter(distances, d -> d.cluster = cluster)[0].distance AS squared_distance"
    )
    return clustered.withColumn("distances", _centroid_distances(centroids)).selectExpr(
        "user_id", "log_rows", "peak_hour", "cluster", distance_sql
    )


def _build_hourly_profiles(logs: DataFrame, zone: str) -> DataFrame:
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    block_counts_sql = f"""transform(sequence(1, {len(_HOURS)}, {_BLOCK_HOURS}), start ->
                     aggregate(slice(hourly, start, {_BLOCK_HOURS}), 0L, (sum, n) -> sum + n))"""
    return (
        logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
        .select("id", "user_id", F.hour(utc_to_local("timestamp", zone)).alias("hour"))
        .distinct()
        .groupBy("user_id")
        .agg(*named_exprs(log_rows="count(*)", hourly=f"array({hourly_counts_sql})"))
        .selectExpr("*", f"{block_counts_sql} AS blocks")
        .selectExpr(
            "user_id",
            "log_rows",
            "transform(hourly, n -> n / log_rows) AS profile",
            "int(array_position(hourly, array_max(hourly))) - 1 AS peak_hour",
            "int(array_position(blocks, array_max(blocks))) - 1 AS busiest_block",
        )
    )


def _compute_centroids(clustered: DataFrame) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the total within-cluster sum of squares."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    sum_squares_sql = "sum(aggregate(profile, 0D, (sum, share) -> sum + share * share))"
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(
            *named_exprs(
                centre=f"array({means_sql})", users="count(*)", squares=sum_squares_sql
            )
        )
        .collect()
    )
    error = sum(
        row.squares - row.users * sum(x * x for x in row.centre)
        for row in cluster_stats
    )
    return {row.cluster: row.centre for row in cluster_stats}, error


def _centroid_distances(centroids: Centroids) -> Column:
    """Return a profile's squared distance to each centroid as a ``(distance, cluster)`` array."""
    centroids_sql = ", ".join(
        f"struct({cluster}, array({', '.join(f'{fraction!r}D' for fraction in centroid)}))"
        for cluster, centroid in sorted(centroids.items())
    )
    return expr(
        f"""transform(CAST(array({centroids_sql}) AS array<struct<cluster int, mean array<double>>>), c ->
                struct(aggregate(zip_with(profile, c.mean, (a, b) -> (a - b) * (a - b)),
                                 0D, (sum, square) -> sum + square) AS distance,
                       c.cluster AS cluster))"""
    )
