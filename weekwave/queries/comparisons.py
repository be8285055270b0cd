"""Seasonality comparisons: per capita, point-in-time, by ISO week and at other time granularities."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators import comparisons
from weekwave.operators.profiles import compare_week_date_conventions
from weekwave.operators.totals import get_latest_weekly_totals
from weekwave.queries.sql_parts import (
    ISO_ROWS,
    TOTAL_ROWS,
    TOTALS,
    latest_sql,
    monthly_sql,
    summary_sql,
)
from weekwave.sources.tables import load_feed, load_table


def seasonality_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season summary per 100,000 inhabitants, so that countries of different sizes are comparable."""
    totals = get_latest_weekly_totals(load_feed(spark, data_dir))
    return comparisons.summarise_per_capita(
        totals, load_table(spark, data_dir, "populations")
    )


SEASONALITY_PER_CAPITA_SQL = f"""
    WITH people AS (SELECT country, ref_year, max(population) AS n FROM populations WHERE population > 0 GROUP BY ALL),
        rates AS (
            SELECT totals.country, month, 100000 * deaths::DOUBLE / n AS deaths
            FROM {TOTALS} totals ASOF JOIN people ON totals.country = people.country AND totals.year >= ref_year)
    SELECT country, max_season, max_value AS max_rate, min_season, min_value AS min_rate,
        seasonality_index AS rate_index, CASE WHEN min_value > 0 THEN max_value / min_value END AS peak_ratio
    FROM {summary_sql(monthly_sql("rates"))}"""


def seasonality_as_of(
    spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2025
) -> DataFrame:
    """Compute the season summary as of 1 January of each year, excluding later revisions and backfills."""
    return comparisons.summarise_as_of_year_starts(
        load_feed(spark, data_dir), first_year, last_year
    )


SEASONALITY_AS_OF_SQL = f"""
    WITH visible AS (
            SELECT * FROM {TOTAL_ROWS}
            JOIN (SELECT make_date(y, 1, 1) AS as_of FROM range(2016, 2026) years(y)) ON published_at < as_of),
        known AS {latest_sql("visible", "as_of, country, week_label")}
    SELECT * FROM (SELECT as_of, country, count(*)::INT AS n_weeks FROM known GROUP BY ALL)
    JOIN {summary_sql(monthly_sql("known", "as_of, country"), "as_of, country")} USING (as_of, country)"""


def monthly_avg_iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly means under the default week date convention with those under ISO week dates."""
    return compare_week_date_conventions(load_feed(spark, data_dir))


MONTHLY_AVG_ISO_WEEKS_SQL = f"""
    WITH iso_rows AS {ISO_ROWS}
    SELECT country, month, avg(deaths) AS avg_deaths, avg(iso_deaths) AS iso_avg_deaths,
        count(*) FILTER (moved) AS n_moved
    FROM (
        SELECT country, month, deaths, month <> month(monday) AS moved FROM iso_rows
        UNION ALL BY NAME SELECT country, month(monday)::INT AS month, deaths AS iso_deaths FROM iso_rows)
    GROUP BY ALL"""


def monthly_totals_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death totals per calendar month, prorating weeks that span two months."""
    return comparisons.prorate_monthly_totals(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


MONTHLY_TOTALS_PRORATED_SQL = f"""
    SELECT country, month_start, sum(deaths) / 7 AS deaths, count(*)::INT AS days_covered,
        count(*) = day(last_day(month_start)) AS is_complete
    FROM (
        SELECT country, deaths, date_trunc('month', monday + unnest(range(7))::INT)::DATE AS month_start FROM {TOTALS})
    GROUP BY country, month_start"""


def week_of_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly seasonal profile: summary statistics for each week number across years."""
    return comparisons.compute_week_of_year_profile(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


WEEK_OF_YEAR_PROFILE_SQL = f"""
    SELECT country, week_num, count(*)::INT AS n_years, avg(deaths) AS mean_deaths,
        median(deaths::DOUBLE) AS median_deaths, min(deaths) AS min_deaths, max(deaths) AS max_deaths,
        stddev_samp(deaths) AS stddev_deaths, first(year ORDER BY deaths DESC, year) AS max_year
    FROM {TOTALS} GROUP BY ALL"""


def seasonality_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each country's monthly pattern is consistent across years (Kendall's W and the Friedman test)."""
    return comparisons.compute_season_consistency(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


SEASONALITY_CONSISTENCY_SQL = f"""
    WITH ranked AS (
            SELECT *, count(*) OVER (PARTITION BY country, year, avg_deaths) AS tied,
                rank() OVER (PARTITION BY country, year ORDER BY avg_deaths) + (tied - 1) / 2 AS place
            FROM {monthly_sql(TOTALS, "country, year")} QUALIFY count(*) OVER (PARTITION BY country, year) = 12),
        months AS (
            SELECT country, count(*)::INT AS n_years, sum(place) AS total, sum(tied * tied - 1) AS ties
            FROM ranked GROUP BY country, month),
        scored AS (
            SELECT country, n_years AS n, CASE WHEN n_years > 1 THEN 144 * var_pop(total)
                / nullif(n_years * n_years * (12 * 12 * 12 - 12) - n_years * sum(ties), 0) END AS concordance
            FROM months GROUP BY country, n_years)
    SELECT country, coalesce(n, 0) AS n_years, concordance, 11 * n * concordance AS chi_squared,
        chi_squared > 24.725 AS is_seasonal
    FROM (SELECT DISTINCT country FROM {TOTALS}) LEFT JOIN scored USING (country)"""
