"""Count similarity links within a cluster of near-duplicate vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so two vectors within half the threshold angle of the same centroid
are always linked. The cluster members this close to the mean direction form its *core*. One cosine similarity per
member establishes all links within the core, where each member is linked to every other vector.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from weekwave.llm.columns import let
from weekwave.llm.steps import finish_step
from weekwave.operators.joins import join_salted

# Well above the rounding error of a cosine, so a core never includes a pair below the similarity threshold.
_COSINE_MARGIN = 1e-9


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(
        divisor,
        lambda denominator: transform(
            vector, lambda value: try_divide(value, denominator)
        ),
    )


def _normalise(vector: Column) -> Column:
    """Normalise the vector to unit length, first scaling by its largest absolute component to avoid overflow."""
    scaled = _divide_vector(
        vector, array_max(transform(vector, lambda value: F.abs(value)))
    )
    return let(scaled, lambda vec: _divide_vector(vec, sqrt(_dot(vec, vec))))


def find_cores(clusters: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``vec_id``, ``copies`` and ``core`` for rows whose ``embedding`` lies in the core of their cluster.

    The ``crowd`` column identifies the cluster. Any clustering yields valid links; a poor one only shrinks the cores.
    """
    unit_vector = _normalise(col("embedding").cast("array<double>")).alias("unit")
    members = finish_step(clusters.select("vec_id", "copies", "crowd", unit_vector))
    centroids = finish_step(
        members.select("crowd", posexplode("unit").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "value"))).alias("sums"))
        .select("crowd", _normalise(col("sums.value")).alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    is_in_core = _dot(col("unit"), col("centre")) >= half_angle_cosine + _COSINE_MARGIN
    core_members = join_salted(members, centroids, "crowd").filter(is_in_core)
    return finish_step(
        core_members.select("vec_id", "copies", col("crowd").alias("core"))
    )


def links_within_cores(cores: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links`` to other core members (counting copies) and the core's ``root``."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("root")
    )
    return join_salted(cores, totals, "core").select(
        "vec_id", (col("total") - col("copies")).alias("n_links"), "root"
    )
