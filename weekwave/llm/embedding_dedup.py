"""Find near-duplicate embeddings with p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash is a quantised Gaussian random
projection, each table combines several hashes into a bucket id, and vectors that share a bucket in any table get an
exact similarity check. Large buckets are split into tiles, which output one row per vector rather than per pair.
A large bucket is typically dominated by one cluster of near-duplicates. Vectors in its core (see ``vector_cores``)
are guaranteed to match each other and are only compared with the rest of the bucket, so tight clusters scale linearly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weekwave.llm.components import connected_components, find_local_roots
from weekwave.llm.frames import tiles_for_chunk
from weekwave.llm.steps import finish_step
from weekwave.llm.vector_cores import find_cores, links_within_cores
from weekwave.models.per_series import register_package_by_value
from weekwave.operators.joins import join_salted
from weekwave.operators.partitioning import get_shuffle_partitions, repartition_by_keys

MIN_COSINE = 0.95
RECALL = 0.99
CHUNK_VECTORS = 256

_BUCKET_WIDTH_IN_RADII = 4
_FALSE_POSITIVES_PER_BUCKET = 0.2
_PROJECTIONS_PER_CALL = 1 << 21
_COMPONENTS_PER_BATCH = 1 << 21


def _collision_probability(width: float, distance: float) -> float:
    """Return the probability that two points at this distance collide under one quantised Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family with ``n_tables`` tables of ``n_hashes`` projections each, quantised in steps of ``width``."""

    width: float
    n_hashes: int
    n_tables: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def for_recall(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "HashFamily":
        """Choose enough hashes to limit false positives and enough tables to reach ``recall`` at ``min_cosine``."""
        if not 0 < min_cosine < 1 or not 0 < recall < 1:
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _BUCKET_WIDTH_IN_RADII * radius
        p_near = _collision_probability(width, radius)
        p_orthogonal = _collision_probability(width, math.sqrt(2))
        n_hashes = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_orthogonal)
        )
        return cls(
            width, n_hashes, math.ceil(math.log(1 - recall, 1 - p_near**n_hashes)), seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket id per unit vector and table. Ids are not shared across tables or dimensions."""
        dimension = unit_vectors.shape[1]
        shape = (self.n_tables, self.n_hashes)
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            self._drawn[dimension] = (
                rng.standard_normal((dimension, math.prod(shape))) / self.width,
                rng.random(math.prod(shape)),
                rng.integers(1 << 63, size=shape) | 1,
                rng.integers(1 << 63, size=self.n_tables),
            )
        directions, offsets, multipliers, table_keys = self._drawn[dimension]
        bins = (
            np.floor(unit_vectors @ directions + offsets)
            .astype(np.int64)
            .reshape(-1, *shape)
        )
        return (bins * multipliers).sum(axis=2) + table_keys


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Stack equal-length vectors into a matrix and L2-normalise each row in double precision without overflow."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_buckets(vectors: DataFrame, family: HashFamily) -> DataFrame:
    """Return ``vec_id``, ``table`` and ``bucket`` for each vector and hash table."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch["embedding"].to_numpy(zero_copy_only=False)
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                same_dim_rows = np.flatnonzero(dimensions == dimension)
                n_calls = (
                    len(same_dim_rows)
                    * family.n_tables
                    * family.n_hashes
                    // _PROJECTIONS_PER_CALL
                    + 1
                )
                for rows in np.array_split(
                    same_dim_rows, min(n_calls, len(same_dim_rows))
                ):
                    buckets = pa.array(
                        list(family.buckets(_to_unit_vectors(embeddings[rows])))
                    )
                    yield pa.record_batch(
                        {"vec_id": batch["vec_id"].take(rows), "buckets": buckets}
                    )

    hashed = vectors.select("vec_id", "embedding").mapInArrow(
        hash_partition, "vec_id long, buckets array<long>"
    )
    return finish_step(hashed).select(
        "vec_id", posexplode("buckets").alias("table", "bucket")
    )


def _find_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep rows in buckets with multiple vectors, adding the bucket ``size`` and minimum id hash (``leader``)."""
    sizes = buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min(xxhash64("vec_id")).alias("leader")
    )
    return finish_step(join_salted(buckets, sizes.filter(col("size") > 1), "bucket"))


def _assign_candidate_groups(large_buckets: DataFrame) -> DataFrame:
    """Assign each ``vec_id`` a candidate group (``crowd``): the minimum ``leader`` across its large buckets.

    The near-duplicate with the smallest id hash shares a bucket with nearly all the others, so they get the same group.
    """
    return large_buckets.groupBy("vec_id").agg(F.min("leader").alias("crowd"))


def _split_into_tiles(
    large_buckets: DataFrame, cores: DataFrame, chunk_vectors: int
) -> DataFrame:
    """Return ``vec_id``, ``table``, ``tile`` and ``side`` so each pair in a bucket is compared in exactly one tile.

    Only pairs within the bucket's largest core are skipped. Side 0 is compared with itself. A tile
    of two chunks has sides 1 and 2, which are compared with each other.
    """
    members = finish_step(
        large_buckets.select("vec_id", "table", "bucket").join(
            cores.drop("copies"), "vec_id", "left"
        )
    )
    core_size = when(col("core").isNotNull(), col("count")).otherwise(0).alias("size")
    chunk_counts = (
        members.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct(core_size, "core")).alias("largest"),
        )
        .select(
            "bucket",
            col("largest.core").alias("settled_core"),
            ceil(col("largest.size") / chunk_vectors).alias("n_settled"),
            ceil((col("size") - col("largest.size")) / chunk_vectors).alias("n_open"),
        )
    )
    n_active = col("n_open")
    n_core = col("n_settled")
    chunk = col("chunk")
    pair = col("pair")
    n_chunks = n_active + n_core
    id_hash = xxhash64("vec_id")
    core_chunk = when(
        col("core") == col("settled_core"), n_active + pmod(id_hash, n_core)
    )
    side = (
        when(pair == chunk * n_chunks + chunk, 0)
        .when(pair % n_chunks == chunk, 1)
        .otherwise(2)
    )
    return finish_step(
        join_salted(members, chunk_counts.filter(n_active > 0), "bucket")
        .withColumn("chunk", core_chunk.otherwise(pmod(id_hash, n_active)))
        .withColumn("pair", explode(tiles_for_chunk(chunk, n_active, n_chunks)))
        .select(
            "vec_id",
            "table",
            xxhash64("bucket", pair).alias("tile"),
            side.alias("side"),
        )
    )


def plan_comparisons(
    vectors: DataFrame,
    family: HashFamily,
    min_cosine: float,
    chunk_vectors: int = CHUNK_VECTORS,
) -> tuple[DataFrame, DataFrame]:
    """Return tile assignments for the distinct ``vectors`` and the cores used to prune comparisons."""
    shared = _find_shared_buckets(_assign_buckets(vectors, family))
    small = shared.filter(col("size") <= chunk_vectors)
    large = shared.filter(col("size") > chunk_vectors)
    cores = find_cores(
        vectors.join(_assign_candidate_groups(large), "vec_id"), min_cosine
    )
    small_bucket_tiles = small.select(
        "vec_id", "table", col("bucket").alias("tile"), lit(0).alias("side")
    )
    return (
        small_bucket_tiles.union(_split_into_tiles(large, cores, chunk_vectors)),
        cores,
    )


def _find_links_in_tile(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    cores: np.ndarray,
    table: int,
    family: HashFamily,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching row pairs, skipping those that share a core or an earlier bucket to avoid double counting."""
    is_candidate = ((sides[:, None] != sides) | (sides == 0)) & (
        cores[:, None] != cores
    )
    left, right = np.nonzero(
        is_candidate & (unit_vectors @ unit_vectors.T >= min_cosine)
    )
    left, right = left[left < right], right[left < right]
    if len(left):
        for earlier_buckets in family.buckets(unit_vectors).T[:table]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]
            if not len(left):
                break
    return left, right


def _find_links_in_batch(
    batch: pa.Table, family: HashFamily, min_cosine: float
) -> pa.Table:
    """Return ``n_links`` (counting exact duplicates) and the local component ``root`` per tile and matched vector."""
    columns = {name: batch[name].to_numpy() for name in batch.column_names}
    n_links = np.zeros(len(batch), np.int64)
    roots = columns["vec_id"].copy()
    tile_order = np.argsort(columns["tile"])
    tiles = columns["tile"][tile_order]
    for rows in np.split(tile_order, np.flatnonzero(tiles[1:] != tiles[:-1]) + 1):
        unit_vectors = _to_unit_vectors(columns["embedding"][rows])
        table = columns["table"][rows[0]]
        left, right = _find_links_in_tile(
            unit_vectors,
            columns["side"][rows],
            columns["core"][rows],
            table,
            family,
            min_cosine,
        )
        if len(left):
            np.add.at(n_links, rows[left], columns["copies"][rows[right]])
            np.add.at(n_links, rows[right], columns["copies"][rows[left]])
            min_ids = np.full(len(rows), np.iinfo(np.int64).max)
            labels = find_local_roots(len(rows), left, right)
            np.minimum.at(min_ids, labels, roots[rows])
            roots[rows] = min_ids[labels]
    return pa.table(
        {"vec_id": columns["vec_id"], "n_links": n_links, "root": roots}
    ).filter(n_links > 0)


def _link_vectors(
    vectors: DataFrame, min_cosine: float, recall: float, seed: int, chunk_vectors: int
) -> DataFrame:
    n_vectors, dimension = vectors.agg(
        count("*"), zeroifnull(F.max(size("embedding")))
    ).first()
    family = HashFamily.for_recall(n_vectors, min_cosine, recall, seed)
    tiles, cores = plan_comparisons(vectors, family, min_cosine, chunk_vectors)
    core_links = finish_step(links_within_cores(cores))
    labelled = vectors.join(core_links, "vec_id", "left").select(
        "vec_id", "embedding", "copies", coalesce("root", "vec_id").alias("core")
    )
    # Most tiles contain only two or three vectors, so send them to Python in batches.
    n_batches = max(
        get_shuffle_partitions(vectors.sparkSession),
        tiles.count() * dimension // _COMPONENTS_PER_BATCH,
    )
    tile_links = finish_step(
        tiles.join(labelled, "vec_id")
        .withColumn("bundle", pmod("tile", lit(n_batches)))
        .groupBy("bundle")
        .applyInArrow(
            lambda batch: _find_links_in_batch(batch, family, min_cosine),
            "vec_id long, n_links long, root long",
        )
    )
    return tile_links.union(core_links)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 0,
    chunk_vectors: int = CHUNK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate ``embedding`` values and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Every match has cosine similarity of at least ``min_cosine``. Pairs at the threshold are found with probability
    ``recall`` at any input size, and closer pairs almost always. Exact duplicates are collapsed first and always
    found. ``component_id`` is the smallest id in the connected component, and that vector is the one kept.

    Vectors that are null, empty, all zero, or contain null or non-finite values never match, nor do vectors of
    different dimensions. A row with a null id is kept, with no links and a null component. Duplicate rows count
    as one vector. An id with multiple valid vectors yields one row, using the vector with the smallest hash. Empty
    input returns no rows, and extra columns are ignored.
    """
    register_package_by_value()
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    key = when(col("vec_id").isNotNull() & _is_finite_nonzero(vector), digest).alias(
        "key"
    )
    keyed = embeddings.select(col("vec_id").cast("long"), key, vector)
    key_by_id = finish_step(keyed.groupBy("vec_id").agg(F.min("key").alias("key")))
    exact_groups = (
        key_by_id.dropna()
        .groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    vectors = finish_step(
        repartition_by_keys(
            keyed.drop("vec_id").dropDuplicates(["key"]).join(exact_groups, "key"),
            "vec_id",
        )
    )

    links = _link_vectors(vectors, min_cosine, recall, seed, chunk_vectors)
    components = connected_components(links.select("vec_id", "root")).withColumnRenamed(
        "node", "vec_id"
    )
    results = (
        exact_groups.join(
            links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")),
            "vec_id",
            "left",
        )
        .join(components, "vec_id", "left")
        .select(
            "key",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "vec_id").alias("component"),
        )
    )
    component = coalesce("component", "vec_id")
    return join_salted(key_by_id, results, "key", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
