"""Compare the columns and cells of each release with the same provider's previous release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    lit,
    size,
    struct,
    transform,
    when,
)

from weekwave.operators.ordering import (
    latest,
    filter_by_keys,
    with_offset_value,
    with_row_number,
)
from weekwave.operators.releases import (
    FILE_POSITION_COLUMNS,
    RELEASE_ORDER,
    explode_cells,
    is_filled,
    parse_release_headers,
    split_lines,
    filter_valid_files,
)
from weekwave.workspace import checkpoint_dataframe


def with_previous_release(files: DataFrame) -> DataFrame:
    """Add ``previous_file_id``, the provider's previous release. Releases may be heavily skewed by provider."""
    numbered = with_row_number(files, ["provider", *RELEASE_ORDER])
    return with_offset_value(
        numbered, ["provider"], -1, col("file_id"), "previous_file_id"
    ).drop("position")


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count added and dropped columns and flag reordering relative to the provider's previous release."""
    headers = parse_release_headers(lines).select(
        "file_id", array_distinct("names").alias("names")
    )
    files_with_headers = files.select("provider", *RELEASE_ORDER).join(
        headers, "file_id", "left_semi"
    )
    names = col("names")
    previous_names = col("previous_names")
    # Join a first release to itself and null out the match afterwards, to avoid skew from null join keys.
    return (
        with_previous_release(files_with_headers)
        .withColumn("compared_id", coalesce("previous_file_id", "file_id"))
        .join(headers, "file_id")
        .join(headers.toDF("compared_id", "previous_names"), "compared_id")
        .withColumn(
            "previous_names", when(col("previous_file_id").isNotNull(), previous_names)
        )
        .select(
            "file_id",
            "provider",
            "previous_file_id",
            array_size(names).alias("n_columns"),
            array_size(array_except(names, previous_names)).alias("n_added"),
            array_size(array_except(previous_names, names)).alias("n_dropped"),
            (
                array_intersect(names, previous_names)
                != array_intersect(previous_names, names)
            ).alias("is_reordered"),
        )
    )


def _deduplicate_series_lines(parsed_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return the non-empty ``cells`` per key, deduplicated by label, keeping the last by line and then by field.

    Nearly every series has one line with unique labels and stays an array. Only the others are exploded.
    """
    series = (
        parsed_lines.groupBy(*keys)
        .agg(
            count("*").alias("n_lines"),
            first(F.filter("cells", is_filled)).alias("cells"),
        )
        .withColumn("n_labels", size(array_distinct("cells.week_label")))
    )
    is_unambiguous = (col("n_lines") == 1) & (col("n_labels") == size("cells"))
    ambiguous_cells = explode_cells(
        filter_by_keys(parsed_lines, series.filter(~is_unambiguous).select(*keys))
    )
    deduplicated = (
        latest(
            ambiguous_cells, [*keys, "week_label"], ["deaths"], FILE_POSITION_COLUMNS
        )
        .groupBy(*keys)
        .agg(collect_list(struct("week_label", "deaths")).alias("cells"))
    )
    return (
        series.filter(is_unambiguous)
        .select(deduplicated.columns)
        .unionByName(deduplicated)
    )


def diff_releases(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each valid release's added, removed, changed and unchanged cells against the provider's previous one.

    Series are compared as arrays, so the shuffles move one row per line rather than one row per cell.
    """
    releases = with_previous_release(
        filter_valid_files(files.select("provider", *RELEASE_ORDER), lines)
    )
    releases = checkpoint_dataframe(releases.select("file_id", "previous_file_id"))
    successors = releases.select("file_id").join(
        releases.dropna().toDF("next_file_id", "file_id"), "file_id", "left"
    )
    # A quote is a safe delimiter because neither a label nor a cell can contain one.
    entries = transform(
        "cells", lambda cell: concat_ws('"', cell["week_label"], cell["deaths"])
    )
    version = col("version")
    is_current_release = col("compared_id") == col("file_id")
    version_pairs = (
        _deduplicate_series_lines(
            checkpoint_dataframe(split_lines(lines, successors)),
            [*successors.columns, "country", "sex"],
        )
        .withColumn(
            "version",
            struct(col("cells.week_label").alias("labels"), entries.alias("entries")),
        )
        .withColumn(
            "compared_id", explode(array_compact(array("file_id", "next_file_id")))
        )
        .groupBy("compared_id", "country", "sex")
        .agg(
            F.max(when(is_current_release, version)).alias("new"),
            F.max(when(~is_current_release, version)).alias("old"),
        )
    )

    def sum_array_sizes(arrays: Column) -> Column:
        return coalesce(F.sum(array_size(arrays)), lit(0))

    n_shared = sum_array_sizes(array_intersect("new.labels", "old.labels"))
    n_same = sum_array_sizes(array_intersect("new.entries", "old.entries"))
    counts = version_pairs.groupBy(col("compared_id").alias("file_id")).agg(
        (sum_array_sizes(col("new.labels")) - n_shared).alias("n_added"),
        (sum_array_sizes(col("old.labels")) - n_shared).alias("n_removed"),
        (n_shared - n_same).alias("n_changed"),
        n_same.alias("n_same"),
    )
    return releases.join(counts, "file_id", "left").fillna(0, counts.columns)
