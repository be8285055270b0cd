"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from weekwave.llm.steps import finish_step
from weekwave.models.per_series import register_package_by_value
from weekwave.operators.joins import join_salted


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest id in their component, given edges ``(left[i], right[i])``."""
    roots = np.arange(n_nodes)
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars with the same connectivity, reducing the number of iterations."""
    for batch in batches:
        endpoints = np.concatenate(
            [batch["node"].to_numpy(), batch["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[find_local_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    register_package_by_value()
    deduped = (
        edges.toDF("node", "parent").filter(col("node") != col("parent")).distinct()
    )
    return finish_step(
        deduped.sortWithinPartitions("parent").mapInArrow(
            _contract_edges, "node long, parent long"
        )
    )


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    joined = join_salted(edges, _min_parent_per_node(edges, "parent"), "parent", "left")
    return joined.select("node", coalesce("lowest", "parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its smallest parent."""
    return join_salted(edges, _min_parent_per_node(edges, "node"), "node").select(
        explode(array("node", "parent")), "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    pointers = edges.union(edges.select("parent", "parent"))
    return (
        pointers.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable id) for a two-column edge list of 64-bit ids.

    The smallest node in each component is omitted. Edges with a null endpoint, self-loops and duplicate edges
    have no effect. Every iteration is checkpointed, and joins are salted to handle skew from high-degree nodes.
    """
    edges = _materialize_edges(edge_list)
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = _materialize_edges(next(steps)(edges))
    return edges.distinct().toDF("node", "component")
