"""Deduplicate rows with minimal shuffling."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    grouping,
    rand,
    row_number,
    struct,
    when,
    zeroifnull,
)

from weekwave.functions.id_bits import bitmap_bit_mask, bitmap_word_index
from weekwave.operators.ordering import filter_by_keys
from weekwave.operators.partitioning import repartition_by_size, estimate_num_partitions
from weekwave.workspace import written

# The sample is sized so that a key at the hot-key threshold appears at least this often on average.
_DRAWS_PER_HOT_KEY = 50
# Sampling fraction for a table of unknown size. Sufficient for tasks of 100,000 rows or more.
_FIRST_FRACTION = 0.001

# Maximum number of duplicate-id bitmap words to broadcast, at two longs each.
MAX_BROADCAST_WORDS = 4_000_000


class KeyCounts(NamedTuple):
    """A table's exact row count, the sampling ``fraction``, and the frequent keys with their sample counts (``draws``)."""

    n_rows: int
    fraction: float
    frequent: pa.Table


def sample_key_counts(
    df: DataFrame, keys: Sequence[str], fraction: float | None = None
) -> KeyCounts:
    """Count all rows and sample their keys in one pass: only sampled rows keep their key, and a rollup adds the total."""
    fraction = fraction or _FIRST_FRACTION
    is_frequent = col("key").isNotNull() & (col("draws") >= _DRAWS_PER_HOT_KEY)
    counts = (
        df.select(when(rand(seed=0) < fraction, struct(*keys)).alias("key"))
        .rollup("key")
        .agg(count("*").alias("draws"), (grouping("key") == 1).alias("is_total"))
        .filter(col("is_total") | is_frequent)
        .select("key.*", "draws", "is_total")
        .toArrow()
    )
    is_total = pc.field("is_total")
    n_rows = sum(counts.filter(is_total)["draws"].to_pylist())
    return KeyCounts(n_rows, fraction, counts.filter(~is_total))


def preaggregate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    n_rows: int,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Pre-aggregate keys that would fill at least half a task. ``aggregate_fn`` must be safe to reapply.

    Hot keys are detected by sampling, at most about two per task. Misclassifying a key affects only performance.
    Passing ``counts`` from ``sample_key_counts`` saves a scan, unless its sample is too small for the task count.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    if not n_partitions:
        return df
    hot_key_threshold = n_rows / n_partitions / 2
    fraction = min(1.0, _DRAWS_PER_HOT_KEY / hot_key_threshold)
    if counts is None or counts.fraction < fraction:
        counts = sample_key_counts(df, keys, fraction)
    hot_keys = counts.frequent.filter(
        pc.field("draws") >= hot_key_threshold * counts.fraction
    ).select(keys)
    if not hot_keys.num_rows:
        return df
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    return filter_by_keys(df, hot_keys_df, "left_anti").unionByName(
        aggregate_fn(filter_by_keys(df, hot_keys_df))
    )


def deduplicate_publications(
    df: DataFrame, n_rows: int, counts: KeyCounts | None = None
) -> DataFrame:
    """Drop exact duplicates from a feed of at most ``n_rows`` rows, add and partition by bitmap ``word``, in id order.

    Adjacent ids stay co-located, which compresses far better than hash partitioning on all columns.
    ``counts`` is an optional precomputed result of ``sample_key_counts`` by ``cell_id``.
    """
    df = preaggregate_hot_keys(
        df, ["cell_id"], lambda hot_rows: hot_rows.distinct(), n_rows, counts
    ).withColumn("word", bitmap_word_index())
    dedup_window = Window.partitionBy(
        "cell_id", *(name for name in df.columns if name != "cell_id")
    ).orderBy("cell_id")
    numbered = repartition_by_size(df, "word", n_rows).withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    return numbered.filter(col("copy_no") == 1).drop("copy_no")


def _build_duplicate_id_bitmap(feed: DataFrame) -> DataFrame:
    """Return ``(word, repeated)`` bitmap rows that flag every duplicate id, possibly with false positives."""
    present_bits = bit_or(bitmap_bit_mask())
    even_count_bits = present_bits.bitwiseXOR(bit_xor(bitmap_bit_mask()))
    n_duplicates = count("*") - bit_count(present_bits)
    # Unless the ids with an even count account for all duplicates in a word, any of its ids may be duplicated.
    duplicate_bits = when(
        n_duplicates == bit_count(even_count_bits), even_count_bits
    ).otherwise(present_bits)
    return (
        feed.groupBy(bitmap_word_index())
        .agg(duplicate_bits.alias("repeated"))
        .filter(col("repeated") != 0)
    )


def deduplicate_feed(
    feed: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Drop exact duplicates from the feed, detecting candidates by id and shuffling only those rows.

    Falls back to a full shuffle, with the same result, if the duplicate-id bitmap is too large to broadcast.
    """
    bitmap = written(_build_duplicate_id_bitmap(feed), "repeated-ids")
    if bitmap.count() > max_broadcast_words:
        return written(
            deduplicate_publications(feed, feed.count()).select(feed.columns),
            "distinct-feed",
        )
    joined = feed.withColumn("word", bitmap_word_index()).join(
        broadcast(bitmap), "word", "left"
    )
    is_unique = zeroifnull("repeated").bitwiseAND(bitmap_bit_mask()).eqNullSafe(0)
    deduplicated = written(
        joined.filter(~is_unique).select(feed.columns).distinct(), "repeated-rows"
    )
    return joined.filter(is_unique).select(feed.columns).union(deduplicated)
