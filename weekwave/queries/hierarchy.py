"""Weekly totals rolled up the area hierarchy and merged across area code changes."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators.hierarchy import (
    compare_with_members,
    roll_up,
    merge_recoded_series,
)
from weekwave.operators.totals import get_latest_weekly_totals
from weekwave.queries.sql_parts import TOTALS
from weekwave.sources.tables import load_feed, load_table


def area_rollup_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly totals from leaf areas to every region, country and aggregate above them."""
    return roll_up(
        get_latest_weekly_totals(load_feed(spark, data_dir)),
        load_table(spark, data_dir, "areas"),
    )


AREA_ROLLUP_WEEKLY_SQL = f"""
    WITH RECURSIVE above(leaf, ancestor) AS (
        SELECT country, parent_code FROM areas
        WHERE country NOT IN (SELECT parent_code FROM areas WHERE parent_code IS NOT NULL)
        UNION SELECT leaf, parent_code FROM above JOIN areas ON country = ancestor)
    SELECT ancestor AS country, week_label, sum(deaths)::BIGINT AS deaths, count(*) AS n_leaves
    FROM {TOTALS} totals JOIN above ON leaf = totals.country WHERE ancestor IS NOT NULL GROUP BY ancestor, week_label"""


def recoded_series_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the series of each recoded area into a single series under its current code."""
    return merge_recoded_series(
        get_latest_weekly_totals(load_feed(spark, data_dir)),
        load_table(spark, data_dir, "areas"),
    )


RECODED_SERIES_STITCH_SQL = f"""
    WITH RECURSIVE chain(code, last_code, steps) AS (
        SELECT DISTINCT replaced_by, replaced_by, 0 FROM areas
        WHERE replaced_by NOT IN (SELECT country FROM areas WHERE replaced_by IS NOT NULL)
        UNION ALL SELECT country, last_code, steps + 1 FROM chain JOIN areas ON replaced_by = code)
    SELECT coalesce(last_code, country) AS current_code, week_label, country AS source_code,
        coalesce(steps, 0) AS links, deaths
    FROM {TOTALS} LEFT JOIN chain ON code = country
    QUALIFY row_number() OVER (PARTITION BY current_code, week_label ORDER BY links, country) = 1"""


def member_sum_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each aggregate's published weekly total against the sum of its direct members."""
    return compare_with_members(
        get_latest_weekly_totals(load_feed(spark, data_dir)),
        load_table(spark, data_dir, "areas"),
    )


MEMBER_SUM_RECONCILIATION_SQL = f"""
    WITH totals AS {TOTALS}
    SELECT whole.country, whole.week_label, whole.deaths, count(*) AS n_members, count(part.deaths) AS n_reporting,
        sum(part.deaths)::BIGINT AS member_sum, whole.deaths - member_sum AS difference
    FROM totals whole
    JOIN areas ON parent_code = whole.country AND areas.country <> whole.country
    LEFT JOIN totals part ON part.country = areas.country AND part.week_label = whole.week_label
    GROUP BY whole.country, whole.week_label, whole.deaths"""
