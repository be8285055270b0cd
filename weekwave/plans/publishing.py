"""Batch jobs that fully rebuild an output from the feed or the releases.

Each job writes its own subfolders of ``output_dir``. A rerun replaces them and archives the old ones in ``_earlier/``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from weekwave.functions.cells import count_of, empty_as_null
from weekwave.functions.weeks import WEEK_NUMBERS, is_numbered_week, parse_year_and_week
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import latest
from weekwave.operators.partitioning import get_shuffle_partitions
from weekwave.operators.profiles import compute_monthly_means, summarise_seasons
from weekwave.operators.quality import rejection_reason
from weekwave.operators.release_checks import get_rejected_lines, validate_releases
from weekwave.operators.releases import extract_release_cells
from weekwave.operators.repeats import deduplicate_feed
from weekwave.operators.reshape import COUNTRY_HEADER, parse_cells
from weekwave.operators.revisions import revision_history
from weekwave.operators.totals import CELL_KEY
from weekwave.sources.csv_files import csv_reader, csv_writer
from weekwave.sources.file_system import replacing

_WEEK_COLUMNS = [f"w{week:02d}" for week in WEEK_NUMBERS]
_EXTRACT_COLUMNS = ["freq", "sex", "unit", "country", *_WEEK_COLUMNS]


def _replace(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    with replacing(df.sparkSession, output_dir, table_name) as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{table_name}")


def split_feed(feed: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the feed, then write valid rows to ``accepted/`` and invalid rows to ``quarantine/``.

    Returns both stored tables: accepted rows with an int count, and quarantined rows with a rejection reason.
    """
    validated = deduplicate_feed(feed).withColumn("reason", rejection_reason())
    accepted = (
        validated.filter(col("reason").isNull())
        .drop("reason")
        .withColumn("deaths", count_of(col("deaths")))
    )
    rejected = validated.filter(col("reason").isNotNull())
    return _replace(accepted, output_dir, "accepted"), _replace(
        rejected, output_dir, "quarantine"
    )


def store_revision_history(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write the version history of every cell to ``revision_history/`` and return the stored table."""
    return _replace(revision_history(feed), output_dir, "revision_history")


def validate_and_quarantine_releases(
    files: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Write rejected lines to ``line_quarantine/`` and return the validation result for each file."""
    _replace(get_rejected_lines(files, lines), output_dir, "line_quarantine")
    return validate_releases(files, lines)


def summarise_releases(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a season summary per release and country to ``release_summaries/`` as CSV and return it."""
    group_keys = ("file_id", "country")
    summaries = summarise_seasons(
        compute_monthly_means(parse_cells(extract_release_cells(lines)), group_keys),
        group_keys,
    )
    with replacing(lines.sparkSession, output_dir, "release_summaries") as path:
        csv_writer(summaries).save(path)
    return csv_reader(lines.sparkSession, summaries.schema).load(
        f"{output_dir}/release_summaries"
    )


def _build_extract_lines() -> Column:
    """Build the CSV rows for a series: its data row, preceded by the year's header if it is first in its file."""
    weeks = sequence(lit(WEEK_NUMBERS[0]), lit(WEEK_NUMBERS[-1]))
    header = concat(
        lit(["freq", "sex", "unit", COUNTRY_HEADER]),
        transform(
            weeks, lambda week: format_string("%04d-W%02d", col("ref_year"), week)
        ),
    )
    data_row = concat(
        array(lit("W"), "sex", lit("NR"), "country"),
        transform(weeks, lambda week: try_element_at(col("by_week"), week)),
    )
    return when(col("row_no") == 1, array(header, data_row)).otherwise(array(data_row))


def publish_yearly_extracts(feed: DataFrame, output_dir: str) -> None:
    """Write the latest cells as wide CSV to ``yearly_extracts/ref_year=YYYY/``, each readable by ``read_wide_csv``.

    Each year needs its own header, which Spark's CSV writer cannot produce. Series are therefore repartitioned
    by an explicit partition ID, and the header is inserted as an extra row before each year's first row in
    each partition. This lets a single job write all years, with each year spread across all tasks.
    """
    num_partitions = get_shuffle_partitions(feed.sparkSession)
    year, week = parse_year_and_week(col("week_label"))
    cells = latest(
        filter_not_null(feed, "country").filter(is_numbered_week(col("week_label"))),
        CELL_KEY,
        ["deaths"],
    )
    lines = (
        cells.withColumn("task", pmod(F.hash("country", "sex"), lit(num_partitions)))
        .repartitionById(num_partitions, "task")
        .groupBy("task", year.alias("ref_year"), "country", "sex")
        .agg(
            map_from_entries(
                collect_list(struct(week, empty_as_null(col("deaths"))))
            ).alias("by_week")
        )
        .withColumn(
            "row_no",
            row_number().over(
                Window.partitionBy("task", "ref_year").orderBy("country", "sex")
            ),
        )
        .select(
            "ref_year",
            "row_no",
            posexplode(_build_extract_lines()).alias("place", "fields"),
        )
        .sortWithinPartitions("ref_year", "row_no", "place")
        .selectExpr(
            "ref_year",
            *(f"fields[{i}] AS {name}" for i, name in enumerate(_EXTRACT_COLUMNS)),
        )
    )
    with replacing(feed.sparkSession, output_dir, "yearly_extracts") as path:
        csv_writer(lines).options(header=False, maxRecordsPerFile=0).save(
            path, partitionBy="ref_year"
        )


def read_yearly_extracts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``publish_yearly_extracts`` as one table with columns ``w01`` to ``w53``."""
    schema = ", ".join(f"{name} string" for name in _EXTRACT_COLUMNS) + ", ref_year int"
    lines = (
        csv_reader(spark, schema)
        .option("header", False)
        .load(f"{output_dir}/yearly_extracts")
    )
    return lines.filter(col("freq") != "freq").select(
        "ref_year", "country", "sex", *_WEEK_COLUMNS
    )
