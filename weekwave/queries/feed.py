"""Stored tables built from the feed: validated cells, current cells, revision history and wide extracts."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.functions.weeks import WEEK_NUMBERS
from weekwave.plans.incremental import CurrentCells, CurrentMonthlyMeans
from weekwave.plans.publishing import (
    publish_yearly_extracts,
    read_yearly_extracts,
    split_feed,
    store_revision_history,
)
from weekwave.queries.sql_parts import (
    IS_ISO_WEEK,
    count_sql,
    latest_sql,
    monthly_sql,
    parsed_sql,
)
from weekwave.sources.replay import arrival_batches
from weekwave.sources.tables import load_feed
from weekwave.workspace import new_scratch_path

_LATEST_CELLS = latest_sql("weekly_cells", "country, sex, week_label")


def _backfill(table: CurrentCells | CurrentMonthlyMeans, feed: DataFrame) -> DataFrame:
    for batch in arrival_batches(feed, "cell_id"):
        table.apply(batch)
    return table.read()


def cell_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a typed table of valid rows and a quarantine table, and return the quarantined rows."""
    _, quarantine = split_feed(
        load_feed(spark, data_dir), new_scratch_path(spark, "validated-feed")
    )
    return quarantine.select(
        "cell_id", "country", "sex", "week_label", "deaths", "reason"
    )


CELL_VALIDATION_QUARANTINE_SQL = f"""
    SELECT DISTINCT cell_id, country, sex, week_label, deaths,
        CASE WHEN country IS NULL OR regexp_full_match(country, '[[:space:]]*') THEN 'no_country'
            WHEN sex IS NULL OR sex NOT IN ('F', 'M', 'T') THEN 'bad_sex'
            WHEN NOT {IS_ISO_WEEK} THEN 'bad_week'
            WHEN deaths IS NULL THEN 'no_value'
            WHEN {count_sql("deaths")} IS NULL THEN 'unreadable'
            WHEN {count_sql("deaths")} < 0 THEN 'negative' END AS reason
    FROM weekly_cells WHERE reason IS NOT NULL"""


def current_cells_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches into a stored table of each cell's latest raw value."""
    return _backfill(
        CurrentCells(spark, new_scratch_path(spark, "current-cells")),
        load_feed(spark, data_dir),
    )


CURRENT_CELLS_MERGE_SQL = f"""
    SELECT country, sex, week_label, deaths, cell_id, published_at FROM {_LATEST_CELLS}
    WHERE country IS NOT NULL AND week_label IS NOT NULL AND deaths IS NOT NULL"""


def monthly_avg_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored monthly means of the current cells as each feed batch is applied."""
    return _backfill(
        CurrentMonthlyMeans(spark, new_scratch_path(spark, "current-means")),
        load_feed(spark, data_dir),
    )


MONTHLY_AVG_INCREMENTAL_SQL = f"SELECT * FROM {monthly_sql(parsed_sql(_LATEST_CELLS))}"


def cell_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each cell with its validity interval (SCD Type 2)."""
    return store_revision_history(
        load_feed(spark, data_dir), new_scratch_path(spark, "revision-history")
    )


CELL_REVISION_HISTORY_SQL = """
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * FROM weekly_cells WHERE country IS NOT NULL AND week_label IS NOT NULL)
        WINDOW cell AS (PARTITION BY country, sex, week_label ORDER BY published_at, cell_id)
        QUALIFY row_number() OVER cell = 1 OR deaths IS DISTINCT FROM lag(deaths) OVER cell)
    SELECT cell_id, country, sex, week_label, (row_number() OVER cell)::INT AS version_no, deaths,
        published_at AS valid_from, lead(published_at) OVER cell AS valid_to
    FROM starts WINDOW cell AS (PARTITION BY country, sex, week_label ORDER BY published_at, cell_id)"""


def wide_extract_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's latest cells as yearly wide CSV files and read them back."""
    output_dir = new_scratch_path(spark, "yearly-extracts")
    publish_yearly_extracts(load_feed(spark, data_dir), output_dir)
    return read_yearly_extracts(spark, output_dir)


_WEEK_COLUMNS = ", ".join(
    f"nullif(max(deaths) FILTER (week_label[7:8] = '{week:02d}'), '') AS w{week:02d}"
    for week in WEEK_NUMBERS
)

WIDE_EXTRACT_PUBLISH_SQL = rf"""
    SELECT TRY_CAST(week_label[1:4] AS INT) AS ref_year, country, sex, {_WEEK_COLUMNS} FROM {_LATEST_CELLS}
    WHERE country IS NOT NULL AND regexp_full_match(week_label, '\d{{4}}-W\d\d')
        AND week_label[7:8] BETWEEN '01' AND '53'
    GROUP BY ALL"""
