"""Queries that parse, validate, diff and merge the raw CSV releases from regional offices."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators.release_changes import detect_header_drift, diff_releases
from weekwave.operators.releases import extract_release_cells
from weekwave.plans.incremental import ReleasedCells
from weekwave.plans.publishing import (
    validate_and_quarantine_releases,
    summarise_releases,
)
from weekwave.queries.sql_parts import (
    HEADERS,
    IDENTIFIER_NAMES,
    RELEASE_CELLS,
    SPLIT_LINES,
    USABLE_FILES,
    latest_sql,
    monthly_sql,
    parsed_sql,
    summary_sql,
)
from weekwave.sources.replay import arrival_batches
from weekwave.sources.tables import load_table
from weekwave.workspace import new_scratch_path


def _load_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "extract_files"), load_table(
        spark, data_dir, "extract_lines"
    )


def csv_scan_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all releases into one long-format table of cells, each with its source file, line and field."""
    return extract_release_cells(load_table(spark, data_dir, "extract_lines"))


CSV_SCAN_WIDE_SQL = f"SELECT * FROM {RELEASE_CELLS}"


def seasonality_per_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a season summary per release and country as CSV and read it back."""
    return summarise_releases(
        load_table(spark, data_dir, "extract_lines"),
        new_scratch_path(spark, "release-summaries"),
    )


SEASONALITY_PER_EXTRACT_SQL = f"""
    SELECT * FROM {summary_sql(monthly_sql(parsed_sql(RELEASE_CELLS), "file_id, country"), "file_id, country")}"""


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and line structure of each release, and quarantine lines that cannot be parsed."""
    return validate_and_quarantine_releases(
        *_load_files_and_lines(spark, data_dir),
        new_scratch_path(spark, "line-quarantine"),
    )


EXTRACT_VALIDATION_SQL = rf"""
    WITH heads AS (SELECT *, [name FOR name IN names IF name NOT IN {IDENTIFIER_NAMES}] AS weeks FROM {HEADERS}),
        body AS (
            SELECT file_id, count(*) AS n, count(*) FILTER (len(fields) < len(names)) AS n_short,
                count(*) FILTER (len(fields) > len(names)) AS n_long, count(DISTINCT line_text) AS n_texts
            FROM {SPLIT_LINES} JOIN heads USING (file_id) WHERE line_no <> 1 AND line_text <> '' GROUP BY file_id)
    SELECT file_id,
        CASE WHEN names IS NULL THEN 'empty' WHEN key_no IS NULL THEN 'no_key'
            WHEN len(weeks) = 0 THEN 'no_weeks' ELSE 'ok' END AS status,
        coalesce(len(weeks), 0)::INT AS week_columns,
        coalesce(len([w FOR w IN weeks IF NOT regexp_full_match(w, '\d{{4}}-W\d\d')]), 0)::INT AS bad_labels,
        coalesce(n, 0) AS data_lines, coalesce(n_short, 0) AS short_lines, coalesce(n_long, 0) AS long_lines,
        coalesce(n - n_texts, 0) AS repeated_lines
    FROM extract_files LEFT JOIN heads USING (file_id) LEFT JOIN body USING (file_id)"""


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the headers of each provider's consecutive releases."""
    return detect_header_drift(*_load_files_and_lines(spark, data_dir))


EXTRACT_HEADER_DRIFT_SQL = f"""
    WITH heads AS (
            SELECT file_id, [name FOR name, place IN names IF list_position(names, name) = place] AS own
            FROM {HEADERS}),
        pairs AS (
            SELECT *, lag(file_id) OVER releases AS previous_file_id, lag(own) OVER releases AS earlier
            FROM extract_files JOIN heads USING (file_id)
            WINDOW releases AS (PARTITION BY provider ORDER BY published_at, file_id))
    SELECT file_id, provider, previous_file_id, len(own)::INT AS n_columns,
        if(earlier IS NULL, NULL, len([x FOR x IN own IF NOT list_contains(earlier, x)]))::INT AS n_added,
        len([x FOR x IN earlier IF NOT list_contains(own, x)])::INT AS n_dropped,
        [x FOR x IN own IF list_contains(earlier, x)] <> [x FOR x IN earlier IF list_contains(own, x)] AS is_reordered
    FROM pairs"""


def extract_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's added, removed, changed and unchanged cells relative to the provider's previous release."""
    return diff_releases(*_load_files_and_lines(spark, data_dir))


EXTRACT_RELEASE_DIFF_SQL = f"""
    WITH chain AS (
            SELECT file_id, lag(file_id) OVER (PARTITION BY provider ORDER BY published_at, file_id) AS previous_file_id
            FROM {USABLE_FILES}),
        cells AS (
            SELECT file_id, [country, sex, week_label] AS cell, deaths
            FROM {latest_sql(RELEASE_CELLS, "file_id, country, sex, week_label", "line_no DESC, field_no DESC")}),
        earlier AS (
            SELECT chain.file_id, cell, deaths AS was FROM chain JOIN cells ON cells.file_id = previous_file_id),
        compared AS (SELECT * FROM cells FULL JOIN earlier USING (file_id, cell))
    SELECT file_id, previous_file_id,
        count(deaths) FILTER (was IS NULL) AS n_added, count(was) FILTER (deaths IS NULL) AS n_removed,
        count(*) FILTER (deaths <> was) AS n_changed, count(*) FILTER (deaths = was) AS n_same
    FROM chain LEFT JOIN compared USING (file_id) GROUP BY ALL"""


def extract_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases into one stored table in batches, keeping the latest value of each cell."""
    files, lines = _load_files_and_lines(spark, data_dir)
    table = ReleasedCells(spark, new_scratch_path(spark, "released-cells"))
    for batch in arrival_batches(files, "file_id"):
        table.apply(batch, lines)
    return table.read()


EXTRACT_RELEASE_MERGE_SQL = f"""
    WITH cells AS (SELECT * FROM {RELEASE_CELLS} JOIN extract_files USING (file_id) WHERE country IS NOT NULL)
    SELECT country, sex, week_label, deaths, file_id FROM
    {latest_sql("cells", "country, sex, week_label", "published_at DESC, file_id DESC, line_no DESC, field_no DESC")}"""
