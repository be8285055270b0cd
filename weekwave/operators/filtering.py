"""Filter helpers that control predicate pushdown and data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

_MAX_PUSHDOWN_KEYS = 256


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that are filtered on next. Spark would push the filter below a projection and
    evaluate the expression twice. It does not push a filter below the generator that produces the value, even a
    single-row generator.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(columns_struct)),
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _is_any_of(column: Column, values: Sequence[object]) -> Column:
    """Build a balanced OR tree of null-safe equality predicates.

    Parquet can skip pages on each equality, whereas an ``IN`` list is only pushed down as a range.
    """
    if len(values) < 2:
        return column.eqNullSafe(values[0]) if values else lit(False)
    mid = len(values) // 2
    return _is_any_of(column, values[:mid]) | _is_any_of(column, values[mid:])


def build_pruning_predicate(
    keys_df: DataFrame, bounds: Sequence[object] | None = None
) -> Column:
    """Build a predicate for file and page pruning that matches every value in the single-column ``keys_df``.

    Up to a few hundred keys are matched individually; larger sets fall back to a range, so an exact join must follow.
    Pass the minimum and maximum key as ``bounds`` to avoid an extra pass to compute them.
    """
    key_col = col(keys_df.columns[0])
    values = [value for (value,) in keys_df.distinct().take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(values) <= _MAX_PUSHDOWN_KEYS:
        return _is_any_of(key_col, values)
    min_key, max_key = bounds or keys_df.agg(F.min(key_col), F.max(key_col)).first()
    return key_col.between(min_key, max_key) | key_col.isNull()
