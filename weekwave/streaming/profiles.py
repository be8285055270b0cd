"""Streaming jobs that incrementally update the monthly means, season summary and chart panels."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators.ordering import PUBLICATION_ORDER, latest
from weekwave.operators.profiles import compute_monthly_means, summarise_seasons
from weekwave.operators.reshape import parse_cells
from weekwave.operators.series import build_chart_points
from weekwave.operators.totals import (
    COUNTRY_WEEK_KEY,
    readable,
    filter_total_rows,
    with_calendar,
)
from weekwave.plans.results import POINT_SCHEMA, SUMMARY_SCHEMA
from weekwave.sources.stored_table import BUCKETS, StoredTable, hash_bucket, keep_latest
from weekwave.streaming.job import StreamJob

_PUBLICATION_SCHEMA = "published_at timestamp_ntz, cell_id bigint"


class RunningMonthlyMeans(StreamJob):
    """Maintain running monthly means over all rows received. State is one sum and count per country and month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._means = StoredTable(
            spark,
            f"{folder}/monthly",
            "country string, month int, n_counts bigint, avg_deaths double",
            keep_latest(["country", "month"]),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return compute_monthly_means(parse_cells(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.commit(batch_df)

    def read(self) -> DataFrame:
        return self._means.read()


class LiveSeasonSummary(StreamJob):
    """Maintain the season summary from the latest weekly totals, recomputing only the countries in each batch."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        self._totals = StoredTable(
            spark,
            f"{folder}/totals",
            f"country string, week_label string, deaths int, {_PUBLICATION_SCHEMA}",
            keep_latest(COUNTRY_WEEK_KEY, PUBLICATION_ORDER),
            hash_bucket("country", buckets),
        )
        self._summary = StoredTable(
            spark, f"{folder}/summary", SUMMARY_SCHEMA, keep_latest(["country"])
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return readable(filter_total_rows(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        committed_df = self._totals.commit(
            latest(batch_df, COUNTRY_WEEK_KEY, ["deaths", *PUBLICATION_ORDER])
        )
        totals_df = with_calendar(
            self._totals.read(within=committed_df.select("country"))
        )
        self._summary.commit(summarise_seasons(compute_monthly_means(totals_df)))

    def read(self) -> DataFrame:
        return self._summary.read()


class LivePanels(StreamJob):
    """Maintain the latest chart point for each series and date, partitioned by panel."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        self._points = StoredTable(
            spark,
            f"{folder}/panels",
            f"{POINT_SCHEMA}, {_PUBLICATION_SCHEMA}",
            keep_latest(["series", "date", "panel"], PUBLICATION_ORDER),
            hash_bucket("series", buckets),
            folder_per=["panel"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.commit(
            build_chart_points(parse_cells(batch_df), PUBLICATION_ORDER)
        )

    def read(self) -> DataFrame:
        return self._points.read().drop("cell_id")
