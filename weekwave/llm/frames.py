"""Skew-resistant DataFrame helpers for joins, row replication and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from weekwave.llm.columns import uniform

# This many 64-bit keys produce a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
_REPEAT_BLOCK = 10_000
# Distinct counts are approximate, so oversample by this factor before applying the limit.
_SAMPLE_MARGIN = 1.25


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` against the materialised single-column DataFrame ``keys``.

    Broadcasts up to ``MAX_BROADCAST_KEYS`` keys to avoid shuffling wide rows; larger key sets use a regular join.
    """
    return df.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        keys.columns,
        "left_semi",
    )


def repeated(df: DataFrame, count_col: str, index: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index``. Explodes in blocks to avoid huge arrays."""
    last = col(count_col) - 1
    blocks = df.filter(last >= 0).withColumn(
        index, explode(sequence(lit(0), last, lit(_REPEAT_BLOCK)))
    )
    return blocks.withColumn(
        index, explode(sequence(index, least(col(index) + _REPEAT_BLOCK - 1, last)))
    )


def tiles_for_chunk(chunk: Column, n_active: Column, n_chunks: Column) -> Column:
    """Return the ids of the tiles (chunk pairs) that cover all comparisons for one chunk of a split group.

    The first ``n_active`` chunks are paired with every chunk, including themselves. The rest pair only with those.
    """
    n_pairs = when(chunk < n_active, n_chunks).otherwise(n_active)
    return transform(
        sequence(lit(0), n_pairs - 1),
        lambda other: least(chunk, other) * n_chunks + greatest(chunk, other),
    )


def sample_texts(
    docs: DataFrame, group: Column, max_texts: int, max_groups: int = 1
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per non-null group, returning ``group``, ``text`` and ``draw``.

    Selects the texts with the smallest hashes, so the sample does not depend on row order or partitioning.
    The first pass estimates group sizes so that the second shuffles little more than the sample.
    """
    hashed = docs.select(
        group.alias("group"), "text", uniform("text").alias("draw")
    ).dropna()
    sizes = (
        hashed.groupBy("group").agg(approx_count_distinct("draw")).take(max_groups + 1)
    )
    if len(sizes) > max_groups:
        raise ValueError(f"Cannot sample more than {max_groups} groups")
    if not sizes:
        return hashed
    fractions = create_map(
        *(
            lit(part)
            for name, size in sizes
            for part in (name, _SAMPLE_MARGIN * max_texts / size)
        )
    )
    return (
        hashed.filter(col("draw") < fractions[col("group")])
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("group").orderBy("draw"))
        )
        .filter(col("place") <= max_texts)
        .drop("place")
    )
