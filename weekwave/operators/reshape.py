"""Unpivot wide tables to long format and parse cell text into typed observations."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    from_json,
    lit,
    month,
    posexplode,
    posexplode_outer,
    transform,
    unix_date,
)

from weekwave.functions.cells import count_of, empty_as_null
from weekwave.functions.weeks import parse_week_label
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.partitioning import estimate_num_partitions

# The identifier columns of a wide table. Every other column is a week.
IDENTIFIERS = ("freq", "sex", "unit", "country")

# The header that statistical offices give the country column of a wide file.
COUNTRY_HEADER = "geo\\TIME_PERIOD"

# Spark uses whole-stage codegen and vectorized reads only for scans of up to 100 columns.
_WEEKS_PER_SCAN = 90


def _text_array_sql(columns: Sequence[tuple[str, str]]) -> str:
    """Build SQL for a string array of ``(name, type)`` columns; Column objects would cost a JVM call each."""
    quoted = (("`" + name.replace("`", "``") + "`", dtype) for name, dtype in columns)
    return f"array({', '.join(name if dtype == 'string' else f'string({name})' for name, dtype in quoted)})"


def _get_week_columns(
    wide_df: DataFrame, excluded_columns: Sequence[str]
) -> list[tuple[str, str]]:
    week_columns = [
        (name, dtype) for name, dtype in wide_df.dtypes if name not in excluded_columns
    ]
    if not week_columns:
        raise ValueError(
            f"No week column: the table has only the identifiers {wide_df.columns}"
        )
    return week_columns


def _build_label_lookup(
    spark: SparkSession, week_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    names = from_json(
        lit(json.dumps([name for name, _ in week_columns])), "array<string>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(names).alias("column_no", "week_label")
    )


def _explode_weeks(
    wide_df: DataFrame, keys: Sequence[str], identifiers: Sequence[str], columnar: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty cells with their ``column_no``, and a lookup table from ``column_no`` to ``week_label``.

    With hundreds of columns, exploding an array is nearly twice as fast as ``stack``, which beats ``unpivot``.
    """
    dtypes = dict(wide_df.dtypes)
    week_columns = _get_week_columns(wide_df, (*identifiers, *keys))
    batch_size = _WEEKS_PER_SCAN if columnar else len(week_columns)
    scans = (
        wide_df.select(
            *keys,
            lit(start).alias("start"),
            expr(_text_array_sql(week_columns[start : start + batch_size])).alias(
                "cells"
            ),
        )
        for start in range(0, len(week_columns), batch_size)
    )
    clean_keys = (
        empty_as_null(col(key)).alias(key) if dtypes.get(key) == "string" else key
        for key in keys
    )
    cells = (
        reduce(DataFrame.union, scans)
        .select(*clean_keys, "start", "cells")
        .select(*keys, "start", posexplode_outer("cells").alias("offset", "deaths"))
        .filter(col("deaths") != "")
        .select(*keys, (col("start") + col("offset")).alias("column_no"), "deaths")
    )
    return cells, _build_label_lookup(wide_df.sparkSession, week_columns)


def unpivot_weeks(
    wide_df: DataFrame,
    keys: Sequence[str] = ("country",),
    identifiers: Sequence[str] = IDENTIFIERS,
    columnar: bool = False,
) -> DataFrame:
    """Unpivot to one ``(*keys, week_label, deaths)`` row per non-empty week cell, with the value as a string.

    Identifiers outside ``keys`` are dropped, not filtered on: by default the female, male and total rows
    of a country share a key. Week columns may have any mix of types. The broadcast lookup has one row per column.

    Set ``columnar`` when ``wide_df`` is read directly from Parquet or ORC. Week columns are then scanned in batches,
    which is faster for those formats but would parse a CSV once per batch.
    """
    cells, labels = _explode_weeks(wide_df, keys, identifiers, columnar)
    return cells.join(broadcast(labels), "column_no").select(
        *keys, "week_label", "deaths"
    )


def drop_missing(cells: DataFrame) -> DataFrame:
    """Drop null cells. Missing-value markers such as ``:`` are kept."""
    return filter_not_null(cells, "deaths")


def with_week_parts(df: DataFrame) -> DataFrame:
    """Add the ``year`` (as a string), ``week_num``, ``date`` and ``month`` of ``week_label``."""
    return df.withColumns(parse_week_label(col("week_label"))).withColumn(
        "month", month("date")
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parse ``deaths`` in long-format cells as a count and derive date columns from the week label.

    Null cells are dropped before parsing, so an unparseable cell is kept with a null count and a country
    that only ever reported markers still appears in every result.
    """
    return with_week_parts(
        drop_missing(cells).withColumn("deaths", count_of(col("deaths")))
    )


def parse_wide(
    wide_df: DataFrame,
    keys: Sequence[str] = ("country",),
    identifiers: Sequence[str] = IDENTIFIERS,
    columnar: bool = False,
) -> DataFrame:
    """Unpivot and parse like ``unpivot_weeks`` then ``parse_cells``, but parse labels once per column, not per cell."""
    cells, labels = _explode_weeks(wide_df, keys, identifiers, columnar)
    dated_cells = cells.join(broadcast(with_week_parts(labels)), "column_no").drop(
        "column_no"
    )
    return dated_cells.withColumn("deaths", count_of(col("deaths")))


def _group_columns_by_day(
    spark: SparkSession, week_columns: Sequence[tuple[str, str]]
) -> dict[int, list[int]]:
    """Map each epoch day to the indexes of its week columns. Different labels can resolve to the same day."""
    dated_labels = filter_not_null(
        with_week_parts(_build_label_lookup(spark, week_columns)), "date"
    )
    return dict(
        sorted(
            dated_labels.groupBy(unix_date("date"))
            .agg(collect_list("column_no"))
            .collect()
        )
    )


def get_max_counts_by_date(
    wide_df: DataFrame, key: Column, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Return one ``(key, date, deaths)`` row with the maximum parseable count per non-null ``key`` and day.

    Rows and same-day columns are aggregated before unpivoting, so a shuffle moves one row per key
    instead of one per cell. All days of a key share a partition. For a large table, the aggregated rows are
    repartitioned based on the cell count, so partition size does not grow with the table.
    """
    week_columns = _get_week_columns(wide_df, identifiers)
    columns_by_day = _group_columns_by_day(wide_df.sparkSession, week_columns)
    counts = transform(expr(_text_array_sql(week_columns)), lambda cell: count_of(cell))
    max_exprs_by_day = (
        [f"max(counts[{i}])" for i in column_indexes]
        for column_indexes in columns_by_day.values()
    )
    daily_max_sql = ", ".join(
        f"greatest({', '.join(exprs)})" if len(exprs) > 1 else exprs[0]
        for exprs in max_exprs_by_day
    )
    aggregated = (
        filter_not_null(wide_df.select(key.alias("key"), counts.alias("counts")), "key")
        .groupBy("key")
        .agg(expr(f"array({daily_max_sql})").cast("array<int>").alias("counts"))
    )
    if n_partitions := estimate_num_partitions(
        wide_df.sparkSession, wide_df.count() * len(columns_by_day)
    ):
        aggregated = aggregated.repartition(n_partitions)
    epoch_day = expr(f"array({', '.join(map(str, columns_by_day))})").cast(
        "array<int>"
    )[col("day_no")]
    return (
        aggregated.select("key", posexplode_outer("counts").alias("day_no", "deaths"))
        .filter(col("deaths").isNotNull())
        .select("key", date_from_unix_date(epoch_day).alias("date"), "deaths")
    )
