"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from weekwave.operators.partitioning import get_shuffle_partitions


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` using null-safe equality, so that null keys match each other."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting the join key to handle skew in ``df``.

    ``df`` should have narrow, distinct rows, and ``lookup_df`` few rows per ``key``. Each key's rows are salted across
    all shuffle partitions, and its lookup rows are replicated for each salt in use.
    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    salted_df = df.withColumn(
        "salt",
        pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df.sparkSession))),
    )
    replicated_df = join_null_safe(
        salted_df.select(key, "salt").distinct(), lookup_df, [key]
    )
    return join_null_safe(salted_df, replicated_df, [key, "salt"], how).drop("salt")
