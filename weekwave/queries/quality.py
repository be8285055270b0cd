"""Data quality queries for the feed: parse failures, reconciliation and reporting timeliness."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators.quality import (
    profile_data_quality,
    find_sex_total_mismatches,
    find_snapshot_mismatches,
)
from weekwave.operators.reshape import unpivot_weeks
from weekwave.operators.revisions import compute_timeliness
from weekwave.queries.sql_parts import (
    IS_ISO_WEEK,
    PARSED_FEED,
    PARSED_WIDE,
    count_sql,
    latest_sql,
)
from weekwave.sources.tables import load_feed, load_wide

_IS_KEYED_COUNT = "country IS NOT NULL AND sex IS NOT NULL AND week_label IS NOT NULL AND deaths IS NOT NULL"
_LATEST_COUNTS = latest_sql(
    f"(SELECT * FROM {PARSED_FEED} WHERE {_IS_KEYED_COUNT})", "country, sex, week_label"
)


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that lenient parsing converts to null, by country and cause."""
    return profile_data_quality(load_feed(spark, data_dir))


CELL_QUALITY_PROFILE_SQL = rf"""
    WITH classed AS (
        SELECT *, count(*) OVER (PARTITION BY country, deaths) AS times,
            CASE WHEN deaths IS NULL THEN 'null' WHEN {count_sql("deaths")} IS NOT NULL THEN 'readable'
                WHEN regexp_matches(deaths, '^[[:space:]]*:') THEN 'marker'
                WHEN regexp_full_match(deaths, '[[:space:]]*\d+ [a-z]+[[:space:]]*') THEN 'flagged'
                ELSE 'other' END AS kind
        FROM weekly_cells)
    SELECT country, count(*) AS n_rows, count(*) - count(DISTINCT cell_id) AS n_repeats,
        count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'readable') AS n_readable,
        count(*) FILTER (kind = 'marker') AS n_marker, count(*) FILTER (kind = 'flagged') AS n_flagged,
        count(*) FILTER (kind = 'other') AS n_other,
        first(deaths ORDER BY times DESC, deaths) FILTER (kind NOT IN ('null', 'readable')) AS top_unreadable
    FROM classed GROUP BY country"""


def sex_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks where the female and male counts do not sum to the published total."""
    return find_sex_total_mismatches(load_feed(spark, data_dir))


SEX_TOTAL_RECONCILIATION_SQL = f"""
    SELECT country, week_label, max(deaths) FILTER (sex = 'F') AS female, max(deaths) FILTER (sex = 'M') AS male,
        max(deaths) FILTER (sex = 'T') AS total, total::BIGINT - female - male AS difference
    FROM {_LATEST_COUNTS} GROUP BY country, week_label HAVING difference <> 0"""


def snapshot_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that differ between the wide snapshot and the long-format feed."""
    snapshot_cells = unpivot_weeks(
        load_wide(spark, data_dir), ("country", "sex"), columnar=True
    )
    return find_snapshot_mismatches(snapshot_cells, load_feed(spark, data_dir))


SNAPSHOT_FEED_RECONCILIATION_SQL = f"""
    WITH snapshot AS (
        SELECT country, sex, week_label, max(deaths) AS snapshot_deaths FROM {PARSED_WIDE}
        WHERE {_IS_KEYED_COUNT} GROUP BY ALL)
    SELECT country, sex, week_label, snapshot_deaths, deaths AS feed_deaths,
        CASE WHEN deaths IS NULL THEN 'snapshot_only' WHEN snapshot_deaths IS NULL THEN 'feed_only'
            ELSE 'differs' END AS status
    FROM snapshot FULL JOIN {_LATEST_COUNTS} USING (country, sex, week_label)
    WHERE snapshot_deaths IS DISTINCT FROM deaths"""


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting delay and completeness of first-reported weekly counts, by country and year."""
    return compute_timeliness(load_feed(spark, data_dir))


REPORTING_TIMELINESS_SQL = f"""
    WITH weeks AS (
        SELECT country, TRY_CAST(week_label[1:4] AS INT) AS year, TRY_CAST(week_label[7:8] AS INT) AS week_num,
            list(n ORDER BY published_at, cell_id) AS counts, min(published_at)::DATE AS first_day,
            first(deaths ORDER BY published_at, cell_id) LIKE '% p' AS provisional
        FROM (SELECT *, {count_sql("regexp_replace(deaths, ' p$', '')")} AS n FROM weekly_cells)
        WHERE sex = 'T' AND country IS NOT NULL AND {IS_ISO_WEEK} AND n IS NOT NULL GROUP BY country, week_label)
    SELECT country, year, count(*) AS n_weeks,
        median(first_day - date_trunc('week', make_date(year, 1, 4))::DATE - 7 * (week_num - 1)) AS median_delay_days,
        count(*) FILTER (provisional) AS n_provisional, count(*) FILTER (counts[1] <> counts[-1]) AS n_revised,
        CASE WHEN sum(counts[-1]) > 0 THEN sum(counts[1]) / sum(counts[-1]) END AS completeness
    FROM weeks GROUP BY country, year"""
