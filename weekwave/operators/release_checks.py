"""Validate the header and per-line field counts of each release before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    sha2,
    unhex,
    when,
)

from weekwave.functions.cells import split_fields
from weekwave.functions.weeks import is_well_formed
from weekwave.operators.releases import join_file_metadata, parse_release_headers


def _validate_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's ``status``, header ``width``, and counts of week columns and malformed labels."""
    week_labels = array_compact("labels")
    status = (
        when(col("names").isNull(), "empty")
        .when(col("country_at").isNull(), "no_key")
        .when(array_size(week_labels) == 0, "no_weeks")
        .otherwise("ok")
    )
    return files.join(parse_release_headers(lines), "file_id", "left").select(
        "file_id",
        status.alias("status"),
        array_size("names").alias("width"),
        array_size(week_labels).alias("week_columns"),
        array_size(F.filter(week_labels, lambda label: ~is_well_formed(label))).alias(
            "bad_labels"
        ),
    )


def _field_count() -> Column:
    return array_size(split_fields(col("line_text")))


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def validate_releases(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's validation status and its counts of short, long and duplicate lines."""
    # Detect duplicates by SHA-256, so 32 bytes per line are shuffled instead of its text.
    digest = unhex(sha2("line_text", 256))
    line_stats = (
        lines.filter(_is_data_line())
        .groupBy("file_id", _field_count().alias("n_fields"))
        .agg(count("*").alias("n_lines"), count_distinct(digest).alias("n_texts"))
    )
    n_lines = col("n_lines")
    n_fields = col("n_fields")
    width = col("width")
    count_exprs = {
        "data_lines": when(width.isNotNull(), n_lines),
        "short_lines": when(n_fields < width, n_lines),
        "long_lines": when(n_fields > width, n_lines),
        "repeated_lines": when(width.isNotNull(), n_lines - col("n_texts")),
    }
    return (
        _validate_headers(files, lines)
        .join(line_stats, "file_id", "left")
        .groupBy("file_id", "status", "week_columns", "bad_labels")
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
        .fillna(0)
    )


def get_rejected_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all lines of rejected files and all short or long lines, with the rejection ``reason``."""
    field_count_diff = when(_is_data_line(), _field_count() - col("width"))
    reason = (
        when(col("status") != "ok", col("status"))
        .when(field_count_diff < 0, "short_line")
        .when(field_count_diff > 0, "long_line")
    )
    return (
        join_file_metadata(lines, _validate_headers(files, lines))
        .select("file_id", "line_no", "line_text", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
