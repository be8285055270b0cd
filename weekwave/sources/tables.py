"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "weekly_cells": (
        "cell_id bigint, freq string, sex string, unit string, country string, week_label string, "
        "deaths string, published_at timestamp_ntz"
    ),
    "extract_files": "file_id bigint, provider string, file_name string, published_at timestamp_ntz",
    "extract_lines": "file_id bigint, line_no bigint, line_text string",
    "country_names": "country string, country_name string",
    "areas": "country string, parent_code string, replaced_by string",
    "populations": "country string, ref_year int, population bigint",
}

# Writer options. Parquet v2 delta-encodes IDs and timestamps, which saves space when values are close together.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_WEEK_COLUMN_PATTERN = re.compile(r"\Aw(\d{4})_(\d\d)\Z")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table listed in ``SCHEMAS``. The explicit schema avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long-format feed, which has one row per publication of a cell."""
    return load_table(spark, data_dir, "weekly_cells")


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide-format snapshot, renaming ``geo_time_period`` to ``country``, ``w2015_01`` to ``2015-W01``, etc."""
    wide_df = spark.read.parquet(table_path(data_dir, "weekly_wide"))
    return wide_df.toDF(
        *(
            (
                "country"
                if name == "geo_time_period"
                else _WEEK_COLUMN_PATTERN.sub(r"\1-W\2", name)
            )
            for name in wide_df.columns
        )
    )
