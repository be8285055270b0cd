"""Time series queries on each country's weekly totals: gaps, outliers, trends, lags and level shifts."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators import timeseries
from weekwave.operators.totals import get_latest_weekly_totals
from weekwave.operators.unknown_weeks import allocate_unknown_weeks
from weekwave.queries.sql_parts import (
    IS_ISO_WEEK,
    PARSED_FEED,
    TOTALS,
    iso_label_sql,
    latest_sql,
)
from weekwave.sources.tables import load_feed

# Date spine of Mondays from each country's first total to its last, as-of joined to the totals in both directions.
_FULL_CALENDAR = f"""(
    WITH totals AS {TOTALS},
        grid AS (
            SELECT country, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
            FROM totals GROUP BY country)
    SELECT grid.*, {iso_label_sql("grid.monday")} AS week_label, earlier.monday AS left_day,
        earlier.deaths::DOUBLE AS left_deaths, later.monday AS right_day, later.deaths AS right_deaths
    FROM grid
    ASOF JOIN totals earlier ON grid.country = earlier.country AND grid.monday >= earlier.monday
    ASOF JOIN totals later ON grid.country = later.country AND grid.monday <= later.monday)"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing weeks in each series, which bias its monthly and seasonal means."""
    return timeseries.find_reporting_gaps(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


REPORTING_GAPS_SQL = f"""
    SELECT country, min(week_label) AS first_week, max(week_label) AS last_week, count(*)::INT AS n_weeks
    FROM {_FULL_CALENDAR} WHERE monday <> left_day GROUP BY country, left_day"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing weeks in each country's series by linear interpolation."""
    return timeseries.fill_gaps(get_latest_weekly_totals(load_feed(spark, data_dir)))


SERIES_GAP_FILL_SQL = f"""
    SELECT country, week_label,
        left_deaths + (right_deaths - left_deaths) * (monday - left_day) / greatest(right_day - left_day, 1) AS deaths,
        monday <> left_day AS is_filled
    FROM {_FULL_CALENDAR}"""


def weekly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier weeks, such as data entry errors, using each series' rolling median absolute deviation."""
    return timeseries.detect_local_outliers(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


WEEKLY_OUTLIERS_SQL = f"""
    SELECT country, week_label, deaths, median(deaths::DOUBLE) OVER near AS local_median,
        mad(deaths::DOUBLE) OVER near AS local_mad
    FROM {TOTALS}
    WINDOW near AS (
        PARTITION BY country ORDER BY monday RANGE BETWEEN INTERVAL 42 DAY PRECEDING AND INTERVAL 42 DAY FOLLOWING)
    QUALIFY count(*) OVER near >= 7 AND abs(deaths - local_median) > 5 * greatest(local_mad, 1)"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each weekly series into moving-average trend, seasonal effect and remainder, with adjusted deaths."""
    return timeseries.decompose_classical(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


SEASONAL_DECOMPOSITION_SQL = f"""
    WITH trended AS (
        SELECT *, CASE WHEN count(*) OVER near >= 48 THEN avg(deaths) OVER near END AS trend FROM {TOTALS}
        WINDOW near AS (PARTITION BY country ORDER BY monday
            RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY FOLLOWING))
    SELECT country, week_label, deaths, trend, avg(deaths - trend) OVER (PARTITION BY country, week_num) AS seasonal,
        deaths - seasonal AS adjusted, adjusted - trend AS remainder
    FROM trended"""


def aggregate_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's mortality lead or lag in weeks by cross-correlation with the EU aggregate."""
    return timeseries.compute_lead_lag(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


AGGREGATE_LEAD_LAG_SQL = f"""
    WITH totals AS {TOTALS},
        shifted AS (
            SELECT monday, deaths AS leader, unnest(range(-8, 9))::INT AS best_lag
            FROM totals WHERE country = 'EU27_2020')
    SELECT * FROM (
        SELECT country, best_lag, corr(deaths, leader) AS correlation, count(*)::INT AS n_pairs
        FROM totals JOIN shifted ON totals.monday = shifted.monday + 7 * best_lag WHERE country <> 'EU27_2020'
        GROUP BY ALL HAVING count(*) >= 52 AND min(deaths) < max(deaths) AND min(leader) < max(leader))
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY round(correlation, 6) DESC, best_lag) = 1"""


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week of the strongest level shift in each series, e.g. after a boundary or coverage change."""
    return timeseries.detect_level_shifts(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


LEVEL_SHIFT_DETECTION_SQL = f"""
    WITH cuts AS (
        SELECT country, week_label, count(*) OVER earlier AS k, count(*) OVER later AS m,
            sum(deaths) OVER earlier AS a, sum(deaths) OVER later AS b
        FROM {TOTALS}
        WINDOW earlier AS (PARTITION BY country ORDER BY monday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            later AS (PARTITION BY country ORDER BY monday ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
    SELECT country, week_label AS break_week, k::INT AS n_before, m::INT AS n_after,
        a / k AS mean_before, b / m AS mean_after
    FROM cuts WHERE k >= 52 AND m >= 52
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY (a * a * m + b * b * k) * 100000000000 // (k * m) DESC, k) = 1"""


def unknown_week_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's unknown-week deaths proportionally across its valid ISO weeks as integer counts."""
    return allocate_unknown_weeks(load_feed(spark, data_dir))


_REAL_OR_UNKNOWN_WEEKS = rf"""(
    SELECT *, week_label[7:8] = '99' AS is_unknown FROM {PARSED_FEED}
    WHERE country IS NOT NULL AND deaths IS NOT NULL
        AND ({IS_ISO_WEEK} OR regexp_full_match(week_label, '\d{{4}}-W99')))"""

UNKNOWN_WEEK_ALLOCATION_SQL = f"""
    WITH weighted AS (
        SELECT *, if(deaths > 0 AND NOT is_unknown, deaths::BIGINT, NULL) AS weight,
            sum(deaths) FILTER (deaths > 0 AND is_unknown) OVER same_year AS pool,
            sum(deaths) FILTER (deaths > 0 AND NOT is_unknown) OVER same_year AS total
        FROM {latest_sql(_REAL_OR_UNKNOWN_WEEKS, "country, sex, week_label")}
        WINDOW same_year AS (PARTITION BY country, sex, week_label[1:4]))
    SELECT *, deaths + moved AS adjusted FROM (
        SELECT country, sex, week_label, deaths, coalesce(CASE WHEN is_unknown AND total > 0 THEN -pool
            ELSE pool * weight // total + (
                row_number() OVER (same_year ORDER BY pool * weight % total DESC NULLS LAST, week_label)
                <= pool - sum(pool * weight // total) OVER same_year)::INT END, 0)::BIGINT AS moved
        FROM weighted WINDOW same_year AS (PARTITION BY country, sex, week_label[1:4]))"""
