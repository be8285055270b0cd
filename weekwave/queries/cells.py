"""Row-level queries that unpivot the wide table, parse cells and look up country names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from weekwave.functions.cells import count_of
from weekwave.functions.seasons import season_of
from weekwave.operators import reshape
from weekwave.operators.report import with_country_name
from weekwave.queries.sql_parts import (
    PARSED_FEED,
    SEASON,
    WIDE_CELLS,
    count_sql,
    date_sql,
)
from weekwave.sources.tables import load_feed, load_table, load_wide


def wide_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier columns of the wide table, with the key column renamed to ``country``."""
    return load_wide(spark, data_dir).select(*reshape.IDENTIFIERS)


WIDE_ROW_KEYS_SQL = (
    "SELECT freq, sex, unit, geo_time_period AS country FROM weekly_wide"
)


def unpivot_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table to one ``(country, week, deaths)`` row per non-empty cell, keeping raw values."""
    return reshape.unpivot_weeks(
        load_wide(spark, data_dir), columnar=True
    ).withColumnRenamed("week_label", "week")


UNPIVOT_WEEKS_SQL = f"SELECT country, week_label AS week, deaths FROM {WIDE_CELLS}"


def filled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter empty and withdrawn cells out of the feed."""
    return reshape.drop_missing(load_feed(spark, data_dir)).select(
        "cell_id", "country", "week_label", "deaths"
    )


FILLED_CELLS_SQL = "SELECT cell_id, country, week_label, deaths FROM weekly_cells WHERE deaths IS NOT NULL"


def _count_occurrences(feed: DataFrame, column: str) -> DataFrame:
    return feed.groupBy(column).agg(count("*").alias("n_rows"))


def week_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct week label in the feed with its row count and parsed year and week number."""
    return reshape.with_week_parts(
        _count_occurrences(load_feed(spark, data_dir), "week_label")
    ).drop("date", "month")


WEEK_LABEL_PARTS_SQL = f"""
    SELECT week_label, count(*) AS n_rows, week_label[1:4] AS year, {count_sql("week_label[7:8]")} AS week_num
    FROM weekly_cells GROUP BY week_label"""


def week_label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct week label in the feed with its row count and derived date and month."""
    return reshape.with_week_parts(
        _count_occurrences(load_feed(spark, data_dir), "week_label")
    ).drop("year", "week_num")


WEEK_LABEL_DATES_SQL = f"""
    SELECT *, month(date)::INT AS month FROM (
        SELECT week_label, count(*) AS n_rows, {date_sql("week_label")} AS date
        FROM weekly_cells GROUP BY week_label)"""


def cell_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cell value in the feed with its row count and parsed death count."""
    value_counts = _count_occurrences(
        load_feed(spark, data_dir), "deaths"
    ).withColumnRenamed("deaths", "cell")
    return value_counts.withColumn("deaths", count_of(col("cell")))


CELL_TEXT_COUNTS_SQL = f"""
    SELECT *, {count_sql("cell")} AS deaths
    FROM (SELECT deaths AS cell, count(*) AS n_rows FROM weekly_cells GROUP BY ALL)"""


def parse_weekly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-null feed cell into count, year, week, date, month and season; malformed fields become null."""
    parsed = reshape.parse_cells(
        load_feed(spark, data_dir).select("cell_id", "country", "week_label", "deaths")
    )
    return parsed.withColumn("season", season_of(col("month")))


PARSE_WEEKLY_CELLS_SQL = f"""
    SELECT cell_id, country, week_label, deaths, week_label[1:4] AS year, {count_sql("week_label[7:8]")} AS week_num,
        date, month, {SEASON} AS season
    FROM {PARSED_FEED}"""


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country's display name to each feed row, falling back to the country code."""
    enriched = with_country_name(
        load_feed(spark, data_dir), load_table(spark, data_dir, "country_names")
    )
    return enriched.select("cell_id", "country", "country_name", "week_label", "deaths")


COUNTRY_NAME_LOOKUP_SQL = """
    SELECT cell_id, country, coalesce(country_name, country) AS country_name, week_label, deaths
    FROM weekly_cells LEFT JOIN country_names USING (country)"""
