"""Excess mortality by winter, week and episode."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators import excess
from weekwave.operators.totals import get_latest_weekly_totals
from weekwave.queries.sql_parts import TOTALS
from weekwave.sources.tables import load_feed

_BASELINES_SUBQUERY = f"""(
    WITH totals AS {TOTALS}
    SELECT this.country, this.week_label, this.monday, this.deaths, count(past.deaths)::INT AS n_baseline,
        sum(past.deaths) AS past_sum, CASE WHEN count(past.deaths) >= 3 THEN avg(past.deaths) END AS baseline
    FROM totals this LEFT JOIN totals past ON past.country = this.country
        AND past.week_num = least(this.week_num, 52) AND past.year BETWEEN this.year - 5 AND this.year - 1
    GROUP BY ALL)"""


def excess_winter_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each winter's excess deaths relative to the rest of its year, and rank winters by severity."""
    return excess.compute_excess_winter_deaths(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


EXCESS_WINTER_DEATHS_SQL = f"""
    SELECT *,
        (row_number() OVER (PARTITION BY country ORDER BY round(excess_deaths, 6) DESC, winter_year))::INT
            AS severity_rank
    FROM (
        SELECT country, winter_year, (count(*) FILTER (cold))::INT AS winter_weeks,
            (count(*) FILTER (NOT cold))::INT AS other_weeks, avg(deaths) FILTER (cold) AS winter_mean,
            avg(deaths) FILTER (NOT cold) AS other_mean, (winter_mean - other_mean) * winter_weeks AS excess_deaths
        FROM (SELECT *, year(date + INTERVAL 6 MONTH)::INT AS winter_year, month IN (12, 1, 2) AS cold FROM {TOTALS})
        GROUP BY country, winter_year HAVING excess_deaths IS NOT NULL)"""


def excess_deaths_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly excess deaths against a baseline from the five preceding years."""
    return excess.compute_weekly_excess(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )


EXCESS_DEATHS_WEEKLY_SQL = f"""
    SELECT country, week_label, deaths, n_baseline, baseline, deaths - baseline AS excess,
        CASE WHEN baseline > 0 THEN 100 * excess / baseline END AS excess_pct
    FROM {_BASELINES_SUBQUERY}"""


def excess_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained excess deaths, with their duration, total excess and peak week."""
    return excess.excess_episodes(get_latest_weekly_totals(load_feed(spark, data_dir)))


EXCESS_EPISODES_SQL = f"""
    WITH high AS (
            SELECT *, lag(monday) OVER (PARTITION BY country ORDER BY monday) IS DISTINCT FROM monday - 7 AS opens
            FROM {_BASELINES_SUBQUERY} WHERE baseline > 0 AND 10 * deaths::BIGINT * n_baseline > 11 * past_sum),
        runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY country ORDER BY monday) AS run FROM high)
    SELECT country, min(week_label) AS first_week, max(week_label) AS last_week, count(*)::INT AS n_weeks,
        sum(deaths - baseline) AS excess, first(week_label ORDER BY deaths DESC, monday) AS peak_week
    FROM runs GROUP BY country, run HAVING count(*) >= 3"""
