"""Order-dependent transformations that avoid moving a whole table or a large group into a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from weekwave.operators.partitioning import repartition_by_range
from weekwave.workspace import checkpoint_dataframe

# The latest publication of a cell is the one that sorts last by these columns.
PUBLICATION_ORDER = ("published_at", "cell_id")

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def latest(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = PUBLICATION_ORDER,
) -> DataFrame:
    """Return ``keys`` and ``value_cols`` of the latest row per key, ordered by ``order_by``. Null keys are kept.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    row_struct = struct(
        *order_by, *(name for name in value_cols if name not in order_by)
    )
    latest_df = df.groupBy(*keys).agg(F.max(row_struct).alias("winner"))
    return latest_df.select(*keys, *(f"winner.{name}" for name in value_cols))


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``df`` that have a null-safe match in ``keys_df``, or those that do not with ``left_anti``."""
    aliased_keys_df = keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns))
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys_df.columns)
    )
    return df.join(aliased_keys_df, join_condition, how)


def sort_balanced(
    df: DataFrame, order_by: Sequence[Column | str], max_rows: int | None = None
) -> DataFrame:
    """Sort ``df`` globally into partitions of bounded size.

    The input partition ID is the tiebreaker, so rows with equal sort keys can be split across range partitions.
    Pass an upper bound on the row count as ``max_rows`` to avoid counting ``df``.
    """
    range_keys = [*order_by, "source_task"]
    n_rows = df.count() if max_rows is None else max_rows
    partitioned_df = repartition_by_range(
        df.withColumn("source_task", spark_partition_id()), range_keys, n_rows
    )
    return partitioned_df.sortWithinPartitions(*order_by).drop("source_task")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort ``df`` and add a global 1-based row number, computed in parallel.

    Each range partition numbers its own rows, offset by the row counts of the preceding partitions. The sorted rows
    are checkpointed first, because Spark would sample different range boundaries if it recomputed them.
    Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_offset_value(
    df: DataFrame, keys: Sequence[str], offset: int, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the row ``offset`` positions ahead if that row has the same ``keys``, otherwise null.

    Replaces ``lag`` and ``lead`` for groups too large for a window. ``df`` must come from ``with_row_number``,
    with ``keys`` as the leading sort columns. The join key is the unique row position, so it cannot be skewed.
    """
    shifted_df = df.select(
        (col("position") - offset).alias("position"),
        struct(*keys).alias("neighbour_key"),
        value.alias(output_col),
    )
    return (
        df.join(shifted_df, "position", "left")
        .withColumn(
            output_col, when(col("neighbour_key") == struct(*keys), col(output_col))
        )
        .drop("neighbour_key")
    )
