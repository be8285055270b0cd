"""Seasonality queries: monthly means, the ranked season summary and each intermediate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekwave.functions.seasons import peak, season_of, get_season_value, trough
from weekwave.operators import profiles
from weekwave.operators.ordering import with_row_number
from weekwave.operators.reshape import parse_cells, parse_wide
from weekwave.queries.sql_parts import (
    FEED_MONTHLY,
    FEED_SUMMARY,
    MONTHLY_RANK,
    PARSED_WIDE,
    SEASON,
    SEASONALITY_RANK,
    WIDE_MONTHLY,
    WIDE_SUMMARY,
    monthly_sql,
    seasonal_sql,
    summary_sql,
)
from weekwave.sources.tables import load_feed, load_wide


def _compute_wide_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.compute_monthly_means(
        parse_wide(load_wide(spark, data_dir), columnar=True)
    ).drop("n_counts")


def _pivot_sql(monthly_relation: str) -> str:
    return f"""
        SELECT *, [{{'season': 'Winter', 'value': Winter}}, {{'season': 'Spring', 'value': Spring}},
            {{'season': 'Summer', 'value': Summer}}, {{'season': 'Autumn', 'value': Autumn}}] AS season_values
        FROM (PIVOT {seasonal_sql(monthly_relation)} ON season IN ('Winter', 'Spring', 'Summer', 'Autumn')
            USING max(season_avg_deaths) GROUP BY country)"""


def monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly deaths per country and calendar month over all feed rows."""
    return profiles.compute_monthly_means(parse_cells(load_feed(spark, data_dir))).drop(
        "n_counts"
    )


MONTHLY_AVG_SQL = f"SELECT country, month, avg_deaths FROM {FEED_MONTHLY}"


def sorted_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the feed's monthly means, ordered by country and month with nulls first."""
    return with_row_number(monthly_avg(spark, data_dir), profiles.monthly_sort_order())


SORTED_MONTHLY_SQL = (
    f"SELECT country, month, avg_deaths, {MONTHLY_RANK} AS position FROM {FEED_MONTHLY}"
)


def monthly_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a season column to the feed's monthly means."""
    return monthly_avg(spark, data_dir).withColumn("season", season_of(col("month")))


MONTHLY_WITH_SEASON_SQL = (
    f"SELECT country, month, avg_deaths, {SEASON} AS season FROM {FEED_MONTHLY}"
)


def monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's highest and lowest monthly mean in the feed, sorted by range descending."""
    return profiles.compute_monthly_range(monthly_avg(spark, data_dir)).orderBy(
        *profiles.seasonality_sort_order()
    )


MONTHLY_RANGE_SQL = f"""
    SELECT country, max(avg_deaths) AS max_avg, min(avg_deaths) AS min_avg, max_avg - min_avg AS seasonality_index
    FROM {FEED_MONTHLY} GROUP BY country"""


def seasonal_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly deaths per country and season in the feed; undated rows get a null season."""
    return profiles.compute_seasonal_means(monthly_avg(spark, data_dir))


SEASONAL_AVG_SQL = f"SELECT * FROM {seasonal_sql(FEED_MONTHLY)}"


def season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the wide table's seasonal means per country into four columns and an ordered array."""
    return profiles.pivot_seasons(_compute_wide_monthly_means(spark, data_dir))


SEASON_PIVOT_SQL = _pivot_sql(WIDE_MONTHLY)


def season_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's four seasonal means per country as an array of (season, value) structs."""
    return profiles.pivot_seasons(monthly_avg(spark, data_dir)).select(
        "country", "season_values"
    )


SEASON_VALUES_SQL = f"SELECT country, season_values FROM ({_pivot_sql(FEED_MONTHLY)})"


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season with the highest mean weekly deaths for each country in the feed."""
    return season_values(spark, data_dir).select(
        "country", peak(col("season_values"))["season"].alias("max_season")
    )


PEAK_SEASON_SQL = f"SELECT country, max_season FROM {FEED_SUMMARY}"


def trough_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season with the lowest mean weekly deaths for each country in the feed."""
    trough_col = trough(col("season_values"))
    return season_values(spark, data_dir).select(
        "country", trough_col["season"].alias("min_season")
    )


TROUGH_SEASON_SQL = f"SELECT country, min_season FROM {FEED_SUMMARY}"


def extreme_season_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each country's peak and trough seasonal means by season label."""
    season_values_col = col("season_values")
    return season_values(spark, data_dir).select(
        "country",
        get_season_value(season_values_col, peak(season_values_col)["season"]).alias(
            "max_value"
        ),
        get_season_value(season_values_col, trough(season_values_col)["season"]).alias(
            "min_value"
        ),
    )


EXTREME_SEASON_VALUES_SQL = f"SELECT country, max_value, min_value FROM {FEED_SUMMARY}"


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's seasonality index: its peak seasonal mean minus its trough seasonal mean."""
    return profiles.summarise_seasons(monthly_avg(spark, data_dir)).select(
        "country", "seasonality_index"
    )


SEASONALITY_INDEX_SQL = f"SELECT country, seasonality_index FROM {FEED_SUMMARY}"


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries whose seasonality index exceeds the anomaly threshold."""
    return profiles.summarise_seasons(monthly_avg(spark, data_dir)).select(
        "country", "seasonality_index", "is_anomaly"
    )


ANOMALY_FLAGS_SQL = f"SELECT country, seasonality_index, is_anomaly FROM {FEED_SUMMARY}"


def seasonality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries in the wide table by seasonality index, descending."""
    index_df = profiles.summarise_seasons(
        _compute_wide_monthly_means(spark, data_dir)
    ).select("country", "seasonality_index")
    return with_row_number(index_df, profiles.seasonality_sort_order())


SEASONALITY_RANKING_SQL = f"SELECT country, seasonality_index, {SEASONALITY_RANK} AS position FROM {WIDE_SUMMARY}"


def seasonality_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed summary: peak and trough seasons, seasonality index, anomaly flag and rank."""
    return with_row_number(
        profiles.summarise_seasons(monthly_avg(spark, data_dir)),
        profiles.seasonality_sort_order(),
    )


SEASONALITY_BY_SEASON_SQL = (
    f"SELECT *, {SEASONALITY_RANK} AS position FROM {FEED_SUMMARY}"
)


def preview_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries in the wide table by seasonality index."""
    return profiles.get_top_rows(
        profiles.summarise_seasons(_compute_wide_monthly_means(spark, data_dir)),
        profiles.seasonality_sort_order(),
    )


PREVIEW_TOP_SQL = f"SELECT ({SEASONALITY_RANK})::INT AS position, * FROM {WIDE_SUMMARY} QUALIFY position <= 20"


def preview_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 monthly means of the wide table, ordered by country and month."""
    return profiles.get_top_rows(
        _compute_wide_monthly_means(spark, data_dir), profiles.monthly_sort_order()
    )


PREVIEW_MONTHLY_SQL = f"""
    SELECT ({MONTHLY_RANK})::INT AS position, country, month, avg_deaths FROM {WIDE_MONTHLY} QUALIFY position <= 20"""


def seasonality_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table's season summary separately for females, males and totals."""
    keys = ("country", "sex")
    cells_df = parse_wide(load_wide(spark, data_dir), keys, columnar=True)
    return profiles.summarise_seasons(
        profiles.compute_monthly_means(cells_df, keys), keys
    )


SEASONALITY_BY_SEX_SQL = f"SELECT * FROM {summary_sql(monthly_sql(PARSED_WIDE, 'country, sex'), 'country, sex')}"


def seasonality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table's season summary per calendar year and flag changes in the peak season."""
    return profiles.summarise_by_year(
        parse_wide(load_wide(spark, data_dir), columnar=True)
    )


SEASONALITY_BY_YEAR_SQL = f"""
    WITH dated AS (SELECT *, year(date)::INT AS year FROM {PARSED_WIDE}),
        years AS {summary_sql(monthly_sql("dated", "country, year"), "country, year")}
    SELECT this.*, this.max_season <> earlier.max_season AS peak_changed
    FROM years this LEFT JOIN years earlier
        ON this.country IS NOT DISTINCT FROM earlier.country AND this.year = earlier.year + 1"""
