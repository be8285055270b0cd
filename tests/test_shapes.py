"""Tests for nearest-neighbour search and clustering of monthly profiles against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_rows, table, totals_frame
from weekwave.models import neighbours
from weekwave.models.neighbours import find_nearest_shapes
from weekwave.models.shapes import cluster_profiles
from weekwave.queries import models


def reference_shapes(data_dir):
    means = totals_frame(data_dir).pivot_table("deaths", "country", "month").dropna()
    means = means[means.mean(axis=1) > 0]
    return means.div(means.mean(axis=1), axis=0)


def random_shapes(count, copies=0):
    rng = np.random.default_rng(count)
    seasonal_signal = rng.uniform(0, 0.3, (count, 1)) * np.cos(
        np.arange(12) * np.pi / 6 - rng.uniform(0, 2 * np.pi, (count, 1))
    )
    shapes = np.vstack(
        [1 + seasonal_signal + rng.normal(0, 0.02, (count, 12)), np.ones((copies, 12))]
    )
    return pd.DataFrame(
        shapes / shapes.mean(axis=1, keepdims=True),
        [f"C{i:05d}" for i in range(len(shapes))],
    )


def shapes_to_dataframe(spark, shapes):
    return table(
        spark,
        "country string, profile array<double>",
        zip(shapes.index, shapes.to_numpy().tolist()),
    )


def validate_and_compute_recall(result_df, shapes):
    """Validate neighbour ranks and distances, and return recall against the exact k nearest neighbours."""
    k = min(5, len(shapes) - 1)
    points = shapes.to_numpy()
    hits = 0
    result_pdf = result_df.toArrow().to_pandas().sort_values("position")
    assert len(result_pdf) == k * len(shapes)
    for country, country_pdf in result_pdf.groupby("country"):
        distances = np.linalg.norm(points - shapes.loc[country].to_numpy(), axis=1)
        assert list(country_pdf.position) == list(range(1, k + 1))
        assert country_pdf.distance.is_monotonic_increasing
        assert len({country, *country_pdf.neighbour}) == k + 1
        np.testing.assert_allclose(
            country_pdf.distance,
            distances[shapes.index.get_indexer(country_pdf.neighbour)],
            1e-9,
            1e-12,
        )
        hits += (country_pdf.distance <= np.sort(distances)[k] + 1e-9).sum()
    return hits / len(result_pdf)


def test_neighbour_search_on_sample_data_probes_multiple_cells(
    spark, any_dir, monkeypatch
):
    cell_counts = []
    original_search = neighbours._search

    def search_spy(probes_df, points_df, k):
        cell_counts.append(points_df.select("cell").distinct().count())
        return original_search(probes_df, points_df, k)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    assert (
        validate_and_compute_recall(
            models.similar_profiles_approx(spark, any_dir), reference_shapes(any_dir)
        )
        >= 0.95
    )
    assert len(cell_counts) == 2 and min(cell_counts) > 1


def test_duplicate_shapes_are_distributed_across_partitions(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = find_nearest_shapes(
        shapes_to_dataframe(spark, random_shapes(10, copies=800))
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [size for _, size in result_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 5 * 810 > 2 * max(partition_sizes)


@pytest.mark.parametrize("options, least_recall", [({"slack": 1.0}, 1.0), ({}, 0.95)])
def test_neighbour_recall_with_many_cells_and_duplicates(spark, options, least_recall):
    shapes = random_shapes(1000, copies=500)
    assert (
        validate_and_compute_recall(
            find_nearest_shapes(
                shapes_to_dataframe(spark, shapes), cell_size=20, **options
            ),
            shapes,
        )
        >= least_recall
    )


@pytest.mark.parametrize("count", [2, 4, 9])
def test_undersized_cells_use_neighbours_from_other_cells(spark, count):
    shapes = random_shapes(count)
    assert (
        validate_and_compute_recall(
            find_nearest_shapes(shapes_to_dataframe(spark, shapes), cell_size=3), shapes
        )
        == 1
    )


def test_single_country_has_no_neighbours(spark):
    assert find_nearest_shapes(shapes_to_dataframe(spark, random_shapes(1))).isEmpty()


def squared_error(shapes, labels):
    return ((shapes - shapes.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def assert_good_clusters(result_df, shapes):
    result_pdf = result_df.toArrow().to_pandas().set_index("country")
    assert sorted(result_pdf.index) == sorted(shapes.index)
    result_pdf = result_pdf.loc[shapes.index]
    assert set(result_pdf.cluster) <= {0, 1, 2, 3}
    assert result_pdf.cluster.nunique() == min(4, len(shapes.drop_duplicates()))

    centroids = shapes.groupby(result_pdf.cluster).mean()
    assigned_distances = np.linalg.norm(
        shapes.to_numpy() - centroids.loc[result_pdf.cluster].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(result_pdf.distance, assigned_distances, 1e-9, 1e-10)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.99

    peak_season = (
        np.roll(shapes.to_numpy(), 1, axis=1)
        .reshape(-1, 4, 3)
        .mean(axis=2)
        .argmax(axis=1)
    )
    assert (
        squared_error(shapes, result_pdf.cluster)
        <= squared_error(shapes, peak_season) + 1e-12
    )


def test_cluster_quality_on_sample_data(spark, any_dir):
    assert_good_clusters(
        models.seasonal_profile_clusters(spark, any_dir), reference_shapes(any_dir)
    )


@pytest.mark.parametrize(
    "strengths",
    [[0.1], [0.1, 0.1, 0.2], [0.1, 0.2, 0.3, 0.4], np.linspace(0.01, 0.5, 40) ** 2],
)
def test_empty_clusters_are_reseeded_when_all_shapes_peak_in_winter(spark, strengths):
    shapes = pd.DataFrame(
        1 + np.outer(strengths, np.cos(np.arange(12) * np.pi / 6))
    ).rename(index=str)
    assert_good_clusters(cluster_profiles(shapes_to_dataframe(spark, shapes)), shapes)


def test_clusters_do_not_depend_on_partitioning(spark):
    shapes_df = shapes_to_dataframe(spark, random_shapes(300))
    assert collect_sorted_rows(cluster_profiles(shapes_df)) == collect_sorted_rows(
        cluster_profiles(shapes_df.repartition(7))
    )
