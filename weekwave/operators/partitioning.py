"""Partitioning helpers for stages whose cost is poorly predicted by shuffle size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Sorting this many narrow rows takes a few hundred MB.
ROWS_PER_TASK = 2_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions.

    Adaptive query execution coalesces partitions that are small in bytes, even if each row is about to expand into
    hundreds of cells or feed a model. An explicit partition count prevents that.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count that uses every core and targets at most ``ROWS_PER_TASK`` rows per partition.

    Returns ``None`` if all rows fit in one partition. By default, Spark sizes partitions by compressed bytes and
    never exceeds the configured number of shuffle partitions.
    """
    if n_rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_size(df: DataFrame, key: Column | str, n_rows: int) -> DataFrame:
    """Hash-partition about ``n_rows`` rows into partitions of bounded size. Each ``key`` group should be small."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, key) if n_partitions else df.repartition(key)


def repartition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition by ``order_by``, sizing partitions as in ``repartition_by_size``.

    Spark makes an extra pass over ``df`` to sample the range boundaries.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
