"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two similar sets share at least one shingle in their prefixes. Each ordering
is therefore a filter with no false negatives, and a candidate pair is verified only if it passes all of them.

1. Deduplicate identical shingle sets.
2. Prefilter in hash order, which needs no corpus statistics. This prunes most of the corpus: the sets whose prefix
   shares too few shingles with other prefixes.
3. Count shingle frequencies in the remaining sets to derive several rarest-first orderings.
4. Group sets by pivot if they share a prefix shingle under the first of these orderings and pass the positional
   filter. Split each group into bounded tiles, then apply all filters and verify the candidates within each tile.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weekwave.llm.batches import map_text_chunks, lengths_to_offsets
from weekwave.llm.components import connected_components
from weekwave.llm.frames import filter_by_keys, tiles_for_chunk
from weekwave.llm.shingles import (
    MAX_ORDERS,
    Tile,
    first_prefix,
    mark_prefixes,
    min_overlap,
    iter_shingle_sets,
)
from weekwave.llm.steps import finish_step
from weekwave.operators.joins import join_salted
from weekwave.operators.partitioning import get_shuffle_partitions, repartition_by_keys

# The prefilter extends each prefix by one shingle per this many, which lets it require more shared shingles.
_SCREEN_STEP = 12
# Shingles found in fewer sets than this are treated as equally rare, so their counts need not be joined back.
_COMMON_FROM = 4
_SHINGLES_PER_SHARD = 500_000
_ROW_KEY = ["doc_id", "text_hash"]
_SCREENED = pa.struct(
    {
        "key": pa.binary(),
        "size": pa.int64(),
        "spare": pa.int64(),
        "prefix": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity join settings. Sets of ``n_words``-word shingles match when ``100 * intersection >= percent * union``.

    The other settings only affect performance: the number of rarest-first orderings, and the approximate maximum
    number of sets and shingles per chunk of a large group. A tile consists of one or two chunks.
    """

    n_words: int = 5
    percent: int = 80
    n_orders: int = 3
    chunk_sets: int = 500
    chunk_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.n_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.n_orders <= MAX_ORDERS
        ):
            raise ValueError(
                f"Need at least one word, a percent from 1 to 100 and 1 to {MAX_ORDERS} orders"
            )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _compute_hash_prefixes(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute the ``key``, ``size`` and extended hash-order ``prefix`` of each row's shingle set.

    Similar sets share at least k shingles when their prefixes are extended by k - 1. ``spare`` is the number of
    prefix shingles that may go unmatched, given that a similar set can be as small as the minimum overlap.
    """

    def build_signature(shingles: np.ndarray) -> tuple:
        overlap = min_overlap(len(shingles), settings.percent)
        prefix = shingles[: len(shingles) - overlap + 1 + len(shingles) // _SCREEN_STEP]
        key = xxhash.xxh3_128_digest(shingles.tobytes())
        return key, len(shingles), len(prefix) - 1 - overlap // _SCREEN_STEP, prefix

    def build_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_signature(shingles)
                for shingles in iter_shingle_sets(texts, settings.n_words)
            ],
            _SCREENED,
        )

    signatures = docs.select(
        col("doc_id").cast("long"),
        _text_hash(),
        map_text_chunks(build_signatures, _SCREENED).alias("set"),
    )
    key = when(col("doc_id").isNotNull() & (col("size") > 0), col("key"))
    return finish_step(
        signatures.select("doc_id", "text_hash", "set.*").withColumn("key", key)
    )


def _deduplicate_sets(prefixes: DataFrame) -> DataFrame:
    """Return one row per ``key``, with the minimum id as ``set_id`` and the prefilter result as ``may_link``."""
    valid_prefixes = prefixes.filter(col("key").isNotNull()).withColumn(
        "owner", xxhash64("key")
    )
    unshared_counts = (
        valid_prefixes.select("owner", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )
    sets = valid_prefixes.groupBy("key", "owner", "spare").agg(
        F.min("doc_id").alias("set_id")
    )
    is_candidate = (zeroifnull("unshared") <= col("spare")).alias("may_link")
    return finish_step(
        sets.join(unshared_counts, "owner", "left").select(
            "key", "set_id", is_candidate
        )
    )


def _mark_shard_prefixes(
    sets: pa.Table, counts: pa.Table, settings: JaccardSettings
) -> pa.Table:
    shingles = pc.list_flatten(sets["shingles"])
    n_sets = (
        counts["n_sets"]
        .take(pc.index_in(shingles, value_set=counts["shingle"]))
        .fill_null(1)
        .to_numpy()
    )
    offsets = lengths_to_offsets(pc.list_value_length(sets["shingles"]).to_numpy())[
        1:-1
    ]
    log_freqs = np.split(np.log2(n_sets).astype(np.uint8), offsets)
    shingle_sets = np.split(shingles.to_numpy(), offsets)
    marks = [
        mark_prefixes(*pair, settings.percent, settings.n_orders)
        for pair in zip(shingle_sets, log_freqs)
    ]
    return pa.table(
        {
            "set_id": sets["set_id"],
            "shingles": sets["shingles"],
            "marks": pa.array(
                [set_marks.tobytes() for set_marks in marks], pa.binary()
            ),
            "prefix": pa.array(
                list(map(first_prefix, shingle_sets, log_freqs, marks)),
                pa.list_(pa.int64()),
            ),
            "commonness": pa.array(
                [set_log_freqs.mean() for set_log_freqs in log_freqs], pa.float64()
            ),
        }
    )


def _build_ordered_sets(
    docs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the ``shingles`` of each candidate set, with its prefix ``marks`` under the rarest-first orderings.

    Each shingle count is shuffled once per shard that needs it rather than once per set, which avoids hot keys.
    """
    hash_list_type = pa.list_(pa.int64())
    shingles = map_text_chunks(
        lambda texts: pa.array(
            list(iter_shingle_sets(texts, settings.n_words)), hash_list_type
        ),
        hash_list_type,
    )
    texts = docs.select(col("doc_id").cast("long").alias("set_id"), "text")
    candidates = repartition_by_keys(
        filter_by_keys(texts, sets.filter("may_link").select("set_id")).distinct(),
        "set_id",
    )
    shingle_sets = finish_step(
        candidates.select("set_id", shingles.alias("shingles")).filter(
            F.size("shingles") > 0
        )
    )

    n_shingles = shingle_sets.agg(zeroifnull(F.sum(F.size("shingles")))).first()[0]
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), n_shingles // _SHINGLES_PER_SHARD
    )
    shard = pmod(xxhash64("set_id"), lit(n_shards)).alias("shard")
    counts = (
        shingle_sets.select(shard, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_sets"), collect_set("shard").alias("shards"))
        .filter(col("n_sets") >= _COMMON_FROM)
        .select(explode("shards").alias("shard"), "shingle", "n_sets")
    )
    return finish_step(
        shingle_sets.select(shard, "*")
        .groupBy("shard")
        .cogroup(counts.groupBy("shard"))
        .applyInArrow(
            lambda shard_sets, shard_counts: _mark_shard_prefixes(
                shard_sets, shard_counts, settings
            ),
            "set_id long, shingles array<long>, marks binary, prefix array<long>, commonness double",
        )
    )


def _build_candidate_groups(
    ordered_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``pivot``, ``set_id`` and ``load`` (fraction of chunk capacity); every similar pair shares a pivot.

    For each prefix shingle, the pivot is the set with the highest mean log shingle frequency, which is likely the
    original. Near-duplicates share many shingles but few pivots, so each pair is compared only a few times.

    Two sets only need to be compared at their first shared shingle, whose position bounds their overlap. A set is
    pruned if that bound is too low even against the smallest set with the shingle (the positional filter of Xiao et
    al., 2008). As a result, pages that share a template but have enough unique words do not form a group.
    """
    size, percent = col("size"), settings.percent
    sized_sets = ordered_sets.withColumn("size", F.size("shingles").cast("long"))
    postings = sized_sets.select(
        "set_id", "commonness", size, posexplode("prefix").alias("place", "shingle")
    )
    pivots = postings.groupBy("shingle").agg(
        max_by("set_id", struct("commonness", "set_id")).alias("pivot"),
        F.min(size).alias("smallest"),
        count("*").alias("holders"),
    )
    shared_postings = join_salted(
        postings.drop("commonness"),
        pivots.filter(col("holders") > 1).drop("holders"),
        "shingle",
    )
    passes_positional_filter = (100 + percent) * (size - col("place")) >= percent * (
        size + col("smallest")
    )
    members = shared_postings.filter(
        passes_positional_filter | (col("set_id") == col("pivot"))
    )
    load = least(
        greatest(size / settings.chunk_shingles, lit(1 / settings.chunk_sets)), lit(1.0)
    )
    return finish_step(members.select("pivot", "set_id", load.alias("load")).distinct())


def _chunk_index(n_chunks: Column) -> Column:
    return pmod(xxhash64("set_id", "pivot"), n_chunks)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk and replicate the pivot to each, so the cost is linear in the group size."""
    chunk_counts = members.groupBy("pivot").agg(ceil(F.sum("load")).alias("n_chunks"))
    is_pivot = col("set_id") == col("pivot")
    n_chunks = col("n_chunks")
    tiles = when(is_pivot, sequence(lit(0), n_chunks - 1)).otherwise(
        array(_chunk_index(n_chunks))
    )
    return join_salted(members, chunk_counts, "pivot").select(
        *members.columns,
        is_pivot.alias("settled"),
        (n_chunks > 1).alias("is_split"),
        explode(tiles).alias("tile"),
    )


def _build_unsettled_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member that is not ``settled`` with every member of its group."""
    is_settled = col("settled")
    chunk_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(~is_settled, col("load")))).alias("n_open"),
        ceil(F.sum(when(is_settled, col("load")).otherwise(0))).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    chunk = when(is_settled, n_open + _chunk_index(n_settled)).otherwise(
        _chunk_index(n_open)
    )
    return (
        join_salted(members, chunk_counts.filter(n_open > 0), "pivot")
        .withColumn("chunk", chunk)
        .select(
            *members.columns,
            explode(tiles_for_chunk(col("chunk"), n_open, n_open + n_settled)).alias(
                "tile"
            ),
        )
    )


def _find_tile_components(sets: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Assign each set the ``root`` of its connected component, skipping pairs that are already connected.

    ``settled`` marks sets known to be connected to the pivot, and propagates to every set in the same component.
    """
    sets = sets.sort_by([("settled", "descending"), ("set_id", "ascending")])
    tile = Tile(sets, settings.percent, settings.n_orders)
    is_settled = sets["settled"].to_numpy()
    roots = np.where(is_settled, 0, np.arange(len(sets)))
    for row in range(len(sets) - 1):
        matches, _ = tile.similar_to(row, roots != roots[row])
        if len(matches):
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return (
        sets.select(["pivot", "set_id", "load", "is_split"])
        .append_column("settled", pa.array(is_settled[roots]))
        .append_column("root", sets["set_id"].take(roots))
    )


def _find_tile_pairs(sets: pa.Table, settings: JaccardSettings) -> pa.Table:
    sets = sets.sort_by("set_id")
    tile = Tile(sets, settings.percent, settings.n_orders)
    ids = sets["set_id"].to_numpy()
    matches, jaccard = zip(
        *(tile.similar_to(row, ids != ids[row]) for row in range(len(sets)))
    )
    left_ids = np.repeat(ids, [len(row_matches) for row_matches in matches])
    return pa.table(
        {
            "left_id": left_ids,
            "right_id": ids[np.concatenate(matches)],
            "jaccard": np.concatenate(jaccard),
        }
    )


def _find_spanning_links(
    ordered_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph.

    In a large group of near-duplicates, almost every set connects to the pivot within its own chunk. These sets need
    no further comparison with each other; only the few remaining ones are compared against the whole group.
    """

    def find_components(tiles: DataFrame) -> DataFrame:
        return finish_step(
            tiles.join(ordered_sets.select("set_id", "shingles", "marks"), "set_id")
            .groupBy("pivot", "tile")
            .applyInArrow(
                lambda sets: _find_tile_components(sets, settings),
                "pivot long, set_id long, load double, is_split boolean, settled boolean, root long",
            )
        )

    first_pass = find_components(
        _build_pivot_tiles(_build_candidate_groups(ordered_sets, settings))
    )
    second_pass = find_components(
        _build_unsettled_tiles(first_pass.filter("is_split").drop("root").distinct())
    )
    return first_pass.union(second_pass).select("set_id", "root")


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return every similar pair of distinct sets as ``left_id`` < ``right_id`` with its ``jaccard`` similarity.

    Each set is identified by the minimum id among its exact duplicates, the ``set_id`` of ``near_duplicate_classes``.
    Edge cases are handled as in that function. Prefer it for large near-duplicate groups, as pairs grow quadratically.
    """
    ordered_sets = _build_ordered_sets(
        docs, _deduplicate_sets(_compute_hash_prefixes(docs, settings)), settings
    )
    return (
        _build_unsettled_tiles(
            _build_candidate_groups(ordered_sets, settings).withColumn(
                "settled", lit(False)
            )
        )
        .join(ordered_sets.select("set_id", "shingles", "marks"), "set_id")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda sets: _find_tile_pairs(sets, settings),
            "left_id long, right_id long, jaccard double",
        )
        .distinct()
    )


def _compute_duplicate_classes(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the rows of ``near_duplicate_classes``, each with the ``text_hash`` of a representative text."""
    prefixes = _compute_hash_prefixes(docs, settings)
    sets = _deduplicate_sets(prefixes)
    components = connected_components(
        _find_spanning_links(_build_ordered_sets(docs, sets, settings), settings)
    )
    labelled_sets = sets.drop("may_link").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    distinct_docs = prefixes.groupBy("doc_id", "key", "size").agg(
        F.min("text_hash").alias("text_hash")
    )
    return join_salted(distinct_docs, labelled_sets, "key", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "set_id", "doc_id").alias("component_id"),
        coalesce("set_id", "doc_id").alias("set_id"),
        "text_hash",
    )


def near_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` per document.

    ``component_id`` is the minimum id in the connected component, and ``set_id`` is the minimum id with an identical
    shingle set. The similarity threshold is inclusive. Texts are never truncated.

    Texts that are null or have no words match nothing, not even each other. Rows with a null id also match nothing
    and get a null component. Duplicate rows count as one document. An id with multiple texts gets a row for each and
    may connect their components. Empty input returns no rows, and other columns are ignored.
    """
    return _compute_duplicate_classes(docs, settings).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each cluster from ``near_duplicate_classes``.

    Rows with a null id belong to no cluster and are all retained. An id with multiple texts keeps one row for each
    text that is not connected to a smaller id.
    """
    canonical_keys = (
        _compute_duplicate_classes(docs, settings)
        .filter(col("doc_id") == col("component_id"))
        .select(*_ROW_KEY)
    )
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.filter(has_id).select(
        col("doc_id").cast("long"), _text_hash(), struct("*").alias("document")
    )
    deduplicated_docs = keyed_docs.join(
        canonical_keys, _ROW_KEY, "left_semi"
    ).dropDuplicates(_ROW_KEY)
    return docs.filter(~has_id).union(deduplicated_docs.select("document.*"))
