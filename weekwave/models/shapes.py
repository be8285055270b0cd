"""Normalised monthly mortality profiles per country, and k-means clustering of those profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from weekwave.functions.seasons import SEASONS
from weekwave.operators.profiles import compute_monthly_means
from weekwave.workspace import checkpoint_dataframe

MONTHS = range(1, 13)

Centroids = Mapping[int, Sequence[float]]


def compute_monthly_profiles(totals_df: DataFrame) -> DataFrame:
    """Compute each country's ``profile``: its twelve monthly means divided by their average.

    Countries with a missing month or a non-positive average are dropped.
    """
    means = array(
        *(F.max(when(col("month") == month, col("avg_deaths"))) for month in MONTHS)
    )
    return (
        compute_monthly_means(totals_df)
        .groupBy("country")
        .agg(means.alias("means"))
        .withColumn(
            "level", aggregate("means", lit(0.0), lambda acc, x: acc + x) / len(MONTHS)
        )
        .filter(col("level") > 0)
        .select(
            "country",
            transform("means", lambda mean: mean / col("level")).alias("profile"),
        )
    )


def _euclidean_distance(centroid: Sequence[float]) -> Column:
    return sqrt(
        expr(
            " + ".join(
                f"pow(profile[{i}] - ({value!r}D), 2)"
                for i, value in enumerate(centroid)
            )
        )
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a ``(distance, cluster)`` struct for the centroid nearest to ``profile``."""
    candidates = (
        struct(_euclidean_distance(c).alias("distance"), lit(i).alias("cluster"))
        for i, c in centroids.items()
    )
    return array_min(array(*candidates))


def _peak_season_index() -> Column:
    means = array(
        *(
            sum(col("profile")[m - 1] for m in months) / len(months)
            for months in SEASONS.values()
        )
    )
    return array_position(means, array_max(means)).cast("int") - 1


def _collect_cluster_stats(
    profiles_df: DataFrame, cluster: Column, prev_cluster: Column
) -> list[Row]:
    """Collect each cluster's mean, size and number of new members relative to ``prev_cluster``."""
    # Round to twelve decimals to mask floating-point differences from task order, keeping centroids reproducible.
    mean = expr(
        f"array({', '.join(f'round(avg(profile[{month - 1}]), 12)' for month in MONTHS)})"
    )
    return (
        profiles_df.select(
            "profile", cluster.alias("cluster"), prev_cluster.alias("former")
        )
        .groupBy("cluster")
        .agg(
            mean.alias("mean"),
            count("*").alias("size"),
            count_if(expr("cluster != former")).alias("joined"),
        )
        .collect()
    )


def _reseed_empty_cluster(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = sorted(set(range(len(SEASONS))) - set(centroids))
    if not empty_clusters:
        return centroids
    distance, profile = profiles_df.agg(
        F.max(struct(_nearest_centroid(centroids)["distance"], "profile"))
    ).first()[0]
    return {**centroids, empty_clusters[0]: profile} if distance > 1e-10 else centroids


def cluster_profiles(profiles_df: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Run k-means with one cluster per season and return ``country``, ``cluster`` and ``distance`` to the centroid.

    Clusters are initialised by peak season, so no random seed is needed and the result is never worse than that
    grouping. Each iteration is a single aggregation that returns one row per cluster. The algorithm converges when
    the fraction of countries that would be reassigned is at most ``tolerance``.
    """
    profiles_df = checkpoint_dataframe(profiles_df)
    cluster, means = _peak_season_index(), {}
    stats = _collect_cluster_stats(profiles_df, cluster, cluster)
    while stats:
        means = {row.cluster: row.mean for row in stats}
        centroids = _reseed_empty_cluster(profiles_df, means)
        next_cluster = _nearest_centroid(centroids)["cluster"]
        stats = _collect_cluster_stats(profiles_df, next_cluster, cluster)
        converged = sum(row.joined for row in stats) <= tolerance * sum(
            row.size for row in stats
        )
        if converged and len(centroids) == len(means):
            break
        cluster = next_cluster
    distance_exprs = (
        when(col("cluster") == i, _euclidean_distance(mean))
        for i, mean in means.items()
    )
    return profiles_df.withColumn("cluster", cluster).select(
        "country",
        "cluster",
        coalesce(*distance_exprs, lit(None).cast("double")).alias("distance"),
    )
