"""Queries that replay a stored table through a streaming job until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.queries.sql_parts import (
    FEED_MONTHLY,
    PARSED_FEED,
    RELEASE_CELLS,
    TOTALS,
    USABLE_FILES,
    count_sql,
    date_sql,
    latest_sql,
    monthly_sql,
    parsed_sql,
    points_sql,
    summary_sql,
)
from weekwave.sources.replay import replay_table
from weekwave.sources.tables import table_path
from weekwave.streaming.alerts import RevisionAlerts
from weekwave.streaming.ingest import CellIngest, DailyPublications
from weekwave.streaming.job import StreamJob
from weekwave.streaming.profiles import (
    LivePanels,
    LiveSeasonSummary,
    RunningMonthlyMeans,
)
from weekwave.streaming.releases import ProviderMonthlyMeans
from weekwave.workspace import new_scratch_path


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(replay_table(job.spark, data_dir, "weekly_cells"))


def stream_cell_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming cells into a typed table, storing each publication exactly once."""
    return _replay_feed(
        CellIngest(spark, new_scratch_path(spark, "cell-ingest")), data_dir
    )


STREAM_CELL_INGEST_SQL = f"""
    SELECT DISTINCT cell_id, country, sex, week_label, published_at, deaths, date, month FROM {PARSED_FEED}"""


def stream_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly means per country as cells arrive."""
    return _replay_feed(
        RunningMonthlyMeans(spark, new_scratch_path(spark, "running-means")), data_dir
    )


STREAM_MONTHLY_AVG_SQL = f"SELECT * FROM {FEED_MONTHLY}"


def stream_seasonality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each country's season summary as new and revised weekly totals arrive."""
    return _replay_feed(
        LiveSeasonSummary(spark, new_scratch_path(spark, "live-summary")), data_dir
    )


STREAM_SEASONALITY_SUMMARY_SQL = f"SELECT * FROM {summary_sql(monthly_sql(TOTALS))}"


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert points into the stored chart panels, keeping the latest value per series and date."""
    return _replay_feed(
        LivePanels(spark, new_scratch_path(spark, "live-panels")), data_dir
    )


STREAM_PANEL_UPSERT_SQL = f"""
    SELECT panel, series, date, deaths, published_at FROM {latest_sql(points_sql(PARSED_FEED), "series, date")}"""


def stream_daily_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed metrics per publication day: volume, duplicates, unparseable cells and late records."""
    return _replay_feed(
        DailyPublications(spark, new_scratch_path(spark, "daily-publications")),
        data_dir,
    )


STREAM_DAILY_PUBLICATIONS_SQL = f"""
    SELECT published_on, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
        count(DISTINCT cell_id) FILTER (deaths IS NOT NULL AND {count_sql("deaths")} IS NULL) AS n_unreadable,
        count(DISTINCT cell_id) FILTER (date IS NULL) AS n_undated,
        count(DISTINCT cell_id) FILTER (published_on - date > 60) AS n_late,
        max(published_on - date)::INT AS max_delay_days
    FROM (SELECT *, published_at::DATE AS published_on, {date_sql("week_label")} AS date FROM weekly_cells)
    GROUP BY published_on"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cells whose latest count differs from the first published count by more than 10%."""
    return _replay_feed(
        RevisionAlerts(spark, new_scratch_path(spark, "revision-alerts")), data_dir
    )


STREAM_REVISION_ALERTS_SQL = f"""
    SELECT country, sex, week_label, first(deaths ORDER BY published_at, cell_id) AS first_deaths,
        last(deaths ORDER BY published_at, cell_id) AS latest_deaths, latest_deaths::BIGINT - first_deaths AS change,
        max(published_at) AS revised_at
    FROM {PARSED_FEED} WHERE country IS NOT NULL AND sex IS NOT NULL AND week_label IS NOT NULL AND deaths IS NOT NULL
    GROUP BY country, sex, week_label HAVING 10 * abs(change) > abs(first_deaths::BIGINT)"""


def stream_extract_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a provider's monthly means whenever a newer release arrives from that provider."""
    job = ProviderMonthlyMeans(
        spark,
        new_scratch_path(spark, "provider-means"),
        table_path(data_dir, "extract_lines"),
    )
    return job.catch_up(replay_table(spark, data_dir, "extract_files"))


STREAM_EXTRACT_REFRESH_SQL = f"""
    SELECT provider, country, month, file_id, avg(deaths) AS avg_deaths
    FROM {parsed_sql(RELEASE_CELLS)}
    JOIN {latest_sql(USABLE_FILES, "provider", "published_at DESC, file_id DESC")} USING (file_id)
    GROUP BY ALL"""
