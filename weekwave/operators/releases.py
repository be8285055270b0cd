"""Parse raw wide CSV releases, each with its own header.

``lines`` is ``(file_id, line_no, line_text)`` with the header on line 1, and ``files`` lists each release's
``provider`` and ``published_at``. Headers are treated as data, so one job can read any number of schemas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    floor,
    get,
    lit,
    pmod,
    posexplode_outer,
    transform,
    when,
)

from weekwave.functions.cells import empty_as_null, split_fields
from weekwave.operators.filtering import build_pruning_predicate
from weekwave.operators.partitioning import repartition_by_keys
from weekwave.operators.reshape import COUNTRY_HEADER, IDENTIFIERS

# Sort keys for releases and for cells within a release. In both cases, the row that sorts last is the latest.
RELEASE_ORDER = ("published_at", "file_id")
FILE_POSITION_COLUMNS = ("line_no", "field_no")

# A file is split into blocks of LINES_PER_SHARD lines, distributed across at most MAX_SHARDS tasks.
LINES_PER_SHARD = 1024
MAX_SHARDS = 8192


def join_file_metadata(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join each line to its row of ``file_metadata``, which grows with the data; Spark picks the join strategy by size.

    The join key is salted by line number to spread a large file over many tasks. A file's metadata is
    replicated only to the shards that contain its lines.
    """
    sharded = lines.withColumn(
        "shard", pmod(floor(col("line_no") / LINES_PER_SHARD), lit(MAX_SHARDS))
    )
    replicated_metadata = file_metadata.join(
        sharded.select("file_id", "shard").distinct(), "file_id"
    )
    return repartition_by_keys(
        sharded.join(replicated_metadata, ["file_id", "shard"]), "file_id", "shard"
    ).drop("shard")


def _index_of(names: Column, name: str) -> Column:
    position = array_position(names, name).cast("int")
    return when(position > 0, position - 1)


def prune_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Prune the archive scan to a batch of ``files``. For a large batch, lines of other files may remain."""
    return lines.filter(build_pruning_predicate(files.select("file_id")))


def parse_release_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column ``names``, country and sex indexes, and ``labels`` (null for identifier columns)."""
    names = col("names")
    return (
        lines.filter(col("line_no") == 1)
        .select("file_id", split_fields(col("line_text")).alias("names"))
        .withColumns(
            {
                "country_at": coalesce(
                    _index_of(names, COUNTRY_HEADER), _index_of(names, "country")
                ),
                "sex_at": _index_of(names, "sex"),
                "labels": transform(
                    names,
                    lambda name: when(~name.isin(*IDENTIFIERS, COUNTRY_HEADER), name),
                ),
            }
        )
    )


def get_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the headers that contain a country column."""
    return (
        parse_release_headers(lines).filter(col("country_at").isNotNull()).drop("names")
    )


def filter_valid_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the rows of ``files`` whose header contains a country column."""
    return files.join(get_valid_headers(lines), "file_id", "left_semi")


def split_lines(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """Parse each data line into sex, country and ``cells``, an array of its fields zipped with the header labels."""
    headers = (
        get_valid_headers(lines)
        if files is None
        else get_valid_headers(lines).join(files, "file_id")
    )
    return (
        join_file_metadata(lines.filter(col("line_no") != 1), headers)
        .withColumn("fields", split_fields(col("line_text")))
        .select(
            *(["file_id"] if files is None else files.columns),
            "line_no",
            empty_as_null(get("fields", "sex_at")).alias("sex"),
            empty_as_null(get("fields", "country_at")).alias("country"),
            arrays_zip(
                col("labels").alias("week_label"), col("fields").alias("deaths")
            ).alias("cells"),
        )
    )


def is_filled(cell: Column) -> Column:
    """Check whether an element of ``cells`` has a week label and a non-empty value."""
    return cell["week_label"].isNotNull() & (cell["deaths"] != "")


def explode_cells(parsed_lines: DataFrame) -> DataFrame:
    """Explode the output of ``split_lines`` into one row per non-empty week cell, with its ``field_no``."""
    metadata_columns = [
        name for name in parsed_lines.columns if name not in ("sex", "country", "cells")
    ]
    return (
        parsed_lines.select(
            *metadata_columns,
            "sex",
            "country",
            posexplode_outer("cells").alias("index", "cell"),
        )
        .filter(is_filled(col("cell")))
        .select(
            *metadata_columns,
            (col("index") + 1).alias("field_no"),
            "sex",
            "country",
            "cell.*",
        )
    )


def extract_release_cells(
    lines: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Return one row per non-empty week field, labelled by its file's header. Invalid files are skipped.

    Missing fields are treated as empty and extra fields are ignored. If ``files`` is given, only those files are
    read and its columns are added to each cell.
    """
    return explode_cells(split_lines(lines, files))
