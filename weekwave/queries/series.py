"""Queries that build chart series from the feed."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.functions.panels import DEFAULT_LAYOUT
from weekwave.operators.ordering import PUBLICATION_ORDER, sort_balanced
from weekwave.operators.reshape import parse_cells
from weekwave.operators.series import (
    build_chart_points,
    collect_series,
    filter_plottable,
    with_series,
)
from weekwave.queries.sql_parts import PARSED_FEED, SERIES, latest_sql, points_sql
from weekwave.sources.tables import load_feed

_LATEST_POINTS = latest_sql(points_sql(PARSED_FEED), "series, date")


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plottable observations in the feed, ordered by country and date."""
    feed_df = load_feed(spark, data_dir)
    points_df = filter_plottable(parse_cells(feed_df)).select(
        "country", "date", "deaths"
    )
    return sort_balanced(points_df, ["country", "date"], max_rows=feed_df.count())


SERIES_POINTS_SQL = f"SELECT country, date, deaths FROM {points_sql(PARSED_FEED)}"


def series_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct spelling of a country code in the feed to its chart series."""
    return with_series(load_feed(spark, data_dir).select("country").dropna().distinct())


SERIES_ALIASES_SQL = f"SELECT DISTINCT country, {SERIES} AS series FROM weekly_cells WHERE country IS NOT NULL"


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published parseable value for each series and date."""
    points_df = build_chart_points(
        parse_cells(load_feed(spark, data_dir)), PUBLICATION_ORDER
    )
    return points_df.select("series", "date", "deaths", "cell_id")


SERIES_UPSERT_SQL = f"SELECT series, date, deaths, cell_id FROM {_LATEST_POINTS}"


def series_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each series with at least one plottable point to its chart panel."""
    series_df = (
        with_series(filter_plottable(parse_cells(load_feed(spark, data_dir))))
        .select("series")
        .distinct()
    )
    return series_df.select(
        DEFAULT_LAYOUT.panel_of(series_df["series"]).alias("panel"), "series"
    )


SERIES_PANELS_SQL = f"SELECT DISTINCT panel, series FROM {points_sql(PARSED_FEED)}"


def series_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each chart series into one row with its panel and its latest points in date order."""
    return collect_series(
        build_chart_points(parse_cells(load_feed(spark, data_dir)), PUBLICATION_ORDER)
    )


SERIES_COLLECT_SQL = f"""
    SELECT panel, series, count(*)::INT AS n_points, min(date) AS first_date, max(date) AS last_date,
        list({{'date': date, 'deaths': deaths}} ORDER BY date) AS points
    FROM {_LATEST_POINTS} GROUP BY panel, series"""
