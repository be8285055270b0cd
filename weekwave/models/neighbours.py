"""Nearest-neighbour search over monthly shapes, without an all-pairs comparison of countries.

Repeated quartile splits partition the space into cells of bounded size, forming a k-d tree with one table per level.
Each shape is first queried against its own cell, which gives an upper bound on the distance to its true neighbours.
It is then queried against only the other cells that intersect that search radius.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from weekwave.models.per_series import register_package_by_value
from weekwave.operators.joins import join_salted
from weekwave.operators.partitioning import repartition_by_keys
from weekwave.workspace import checkpoint_dataframe

_AXES = 11
_QUARTILES = [0.25, 0.5, 0.75]
_FAN_OUT = len(_QUARTILES) + 1

# Broadcast levels with at most this many cells. Deeper levels have enough cells to shuffle without skew.
_MAX_BROADCAST_CELLS = 1 << 16

# Number of pairwise distances held in memory at once while searching a cell.
_BLOCK_ENTRIES = 1 << 20


def _to_fourier_basis() -> Column:
    """Project ``profile`` onto the orthonormal Fourier basis, omitting the constant term shared by all shapes.

    This preserves distances and aligns seasonal amplitude and phase with the axes that the tree splits on.
    """
    angles = 2 * np.pi * np.outer(np.arange(1, 7), np.arange(12)) / 12
    basis = np.vstack([np.cos(angles), np.sin(angles[:-1])])
    basis /= np.linalg.norm(basis, axis=1, keepdims=True)
    axis_exprs = (
        " + ".join(f"({weight!r}D) * profile[{i}]" for i, weight in enumerate(row))
        for row in basis.tolist()
    )
    return expr(f"array({', '.join(axis_exprs)})")


def _compute_cell_splits(points: DataFrame) -> DataFrame:
    """For each cell, return the ``axis`` with the widest interquartile range and the child cell ``edges`` along it."""
    quartiles = array(
        *(
            percentile_approx(col("point")[axis], _QUARTILES, 200)
            for axis in range(_AXES)
        )
    )
    iqrs = transform(
        "quartiles",
        lambda axis_quartiles: array_max(axis_quartiles) - array_min(axis_quartiles),
    )
    edges = concat(
        array(lit(-math.inf)), col("quartiles")[col("axis")], array(lit(math.inf))
    )
    return (
        points.groupBy("cell")
        .agg(quartiles.alias("quartiles"))
        .withColumn("axis", array_position(iqrs, array_max(iqrs)).cast("int") - 1)
        .select("cell", "axis", edges.alias("edges"))
    )


def _assign_child_cells(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to the child cell that contains it."""
    child = size(F.filter("edges", lambda edge: edge < col("point")[col("axis")])) - 1
    return points.join(splits, "cell").select(
        "country", "point", (col("cell") * _FAN_OUT + child).alias("cell")
    )


def _expand_cells_within_radius(visits: DataFrame, splits: DataFrame) -> DataFrame:
    """Expand each visited cell into its children closer than ``reach``; ``gaps`` holds the per-axis distances."""
    axis = col("axis")
    child = col("part")
    edges = col("edges")
    coordinate = col("point")[axis]
    axis_distance = greatest(
        edges[child] - coordinate, coordinate - edges[child + 1], col("gaps")[axis]
    )
    return (
        visits.join(splits, "cell")
        .withColumn("part", explode(sequence(lit(0), lit(_FAN_OUT - 1))))
        .withColumn("gap", axis_distance)
        .withColumn(
            "squared_gap", col("squared_gap") - col("gaps")[axis] ** 2 + col("gap") ** 2
        )
        .filter(col("squared_gap") < col("reach") ** 2)
        .withColumn(
            "gaps",
            transform(
                "gaps",
                lambda old_gap, i: when(i == axis, col("gap")).otherwise(old_gap),
            ),
        )
        .withColumn("cell", col("cell") * _FAN_OUT + child)
        .select(visits.columns)
    )


def _as_matrix(points: pa.ChunkedArray) -> np.ndarray:
    return points.combine_chunks().flatten().to_numpy().reshape(-1, _AXES)


def _search_cell(visitors: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each query point's nearest cell members within its ``radius``, up to ``k + 1`` to allow a self-match."""
    queries = _as_matrix(visitors["point"])
    targets = _as_matrix(members["neighbour_point"])
    n_nearest = min(k + 1, len(targets))
    nearest = np.zeros((len(queries), n_nearest), dtype=np.int64)
    if n_nearest:
        batch_size = max(1, _BLOCK_ENTRIES // len(targets))
        centred = targets - targets[0]
        for start in range(0, len(queries), batch_size):
            scores = (centred**2).sum(axis=1) - 2 * (
                queries[start : start + batch_size] - targets[0]
            ) @ centred.T
            nearest[start : start + batch_size] = np.argpartition(
                scores, n_nearest - 1, axis=1
            )[:, :n_nearest]
    distances = np.linalg.norm(queries[:, None] - targets[nearest], axis=2)
    rows, cols = np.nonzero(distances < visitors["radius"].to_numpy()[:, None])
    matches = [
        visitors["country"].take(rows),
        members["neighbour"].take(nearest[rows, cols]),
        distances[rows, cols],
    ]
    return pa.table(matches, names=["country", "neighbour", "distance"])


def _search(visits: DataFrame, points: DataFrame, k: int) -> DataFrame:
    queries = repartition_by_keys(
        visits.select("cell", "country", "point", "radius"), "cell"
    )
    members = repartition_by_keys(
        points.select("cell", "country", "point").toDF(
            "home", "neighbour", "neighbour_point"
        ),
        "home",
    )
    return (
        queries.groupBy("cell")
        .cogroup(members.groupBy("home"))
        .applyInArrow(
            partial(_search_cell, k=k),
            "country string, neighbour string, distance double",
        )
        .filter(col("country") != col("neighbour"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("country").orderBy("distance", "neighbour")
    )
    return candidates.select(
        "country", position.alias("position"), "neighbour", "distance"
    ).filter(f"position <= {k}")


def _build_tree(shapes: DataFrame, cell_size: int) -> tuple[DataFrame, list[DataFrame]]:
    """Return the shapes as points in cells of up to about ``cell_size``, and the splits per level (at least one)."""
    points = shapes.select(
        "country", _to_fourier_basis().alias("point"), lit(0).cast("long").alias("cell")
    )
    levels = []
    for depth in range(
        math.ceil(math.log(max(shapes.count() / cell_size, _FAN_OUT), _FAN_OUT))
    ):
        splits = checkpoint_dataframe(_compute_cell_splits(points))
        levels.append(
            broadcast(splits) if _FAN_OUT**depth <= _MAX_BROADCAST_CELLS else splits
        )
        points = checkpoint_dataframe(_assign_child_cells(points, levels[-1]))
    return points, levels


def _find_nearest_neighbours(
    shapes: DataFrame, k: int, cell_size: int, slack: float
) -> DataFrame:
    points, levels = _build_tree(shapes, cell_size)
    own_cell_matches = checkpoint_dataframe(
        _select_top_k(_search(points.withColumn("radius", lit(math.inf)), points, k), k)
    )
    radius = coalesce("distance", lit(math.inf))
    visits = points.join(
        own_cell_matches.filter(col("position") == k), "country", "left"
    ).select(
        "country",
        "point",
        col("cell").alias("own_cell"),
        lit(0).cast("long").alias("cell"),
        radius.alias("radius"),
        (radius / slack).alias("reach"),
        array_repeat(lit(0.0), _AXES).alias("gaps"),
        lit(0.0).alias("squared_gap"),
    )
    for splits in levels:
        visits = _expand_cells_within_radius(visits, splits)
    other_cell_matches = _search(visits.filter("cell != own_cell"), points, k)
    return _select_top_k(
        own_cell_matches.drop("position").unionByName(other_cell_matches), k
    )


def find_nearest_shapes(
    shapes: DataFrame, k: int = 5, cell_size: int = 2048, slack: float = 2.0
) -> DataFrame:
    """Return each country's ``k`` nearest neighbours as ``(country, position, neighbour, distance)``.

    Reported distances are exact. A cell is pruned if it cannot reduce the k-th distance by more than a factor
    of ``slack``; ``slack=1`` gives an exact search but visits more cells.

    Countries with identical shapes are limited to ``k + 1`` representatives in the search. This loses no accuracy
    for the remaining duplicates, which are matched to ``k`` of those representatives at distance zero.
    """
    register_package_by_value()
    shapes = checkpoint_dataframe(shapes)
    duplicate_rank = row_number().over(Window.partitionBy("profile").orderBy("country"))
    search_set = checkpoint_dataframe(
        shapes.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k + 1)
    )
    neighbours = search_set.filter(col("copy_no") <= k).withColumnsRenamed(
        {"country": "neighbour", "copy_no": "position"}
    )
    duplicate_matches = join_salted(
        shapes.join(search_set, "country", "left_anti"), neighbours, "profile"
    ).select("country", "position", "neighbour", lit(0.0).alias("distance"))
    return _find_nearest_neighbours(search_set, k, cell_size, slack).unionByName(
        duplicate_matches
    )
