"""Streaming alerts for cells whose count has been revised significantly since first publication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import PUBLICATION_ORDER
from weekwave.operators.totals import CELL_KEY, readable
from weekwave.sources.stored_table import BUCKETS, StoredTable, hash_bucket, keep_latest
from weekwave.streaming.job import StreamJob


class RevisionAlerts(StreamJob):
    """Flag cells whose count changed by more than ``percent`` percent from the earliest to the latest publication.

    Rows are ordered by publication time, so a late-arriving row can raise, update or clear an alert. Cells
    with a single publication cannot have triggered an alert, so they are not written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        percent: int = 10,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder)
        self._percent = percent
        self._revised = StoredTable(
            spark,
            f"{folder}/alerts",
            "country string, sex string, week_label string, first_deaths int, latest_deaths int, change bigint, "
            "revised_at timestamp_ntz, is_raised boolean",
            keep_latest(CELL_KEY),
            hash_bucket("country", buckets),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        publication = struct(*PUBLICATION_ORDER, "deaths")
        first_deaths = col("first.deaths").cast("long")
        change = col("latest.deaths") - first_deaths
        return (
            readable(filter_not_null(stream_df, *CELL_KEY))
            .groupBy(*CELL_KEY)
            .agg(F.min(publication).alias("first"), F.max(publication).alias("latest"))
            .filter(col("first.cell_id") != col("latest.cell_id"))
            .select(
                *CELL_KEY,
                col("first.deaths").alias("first_deaths"),
                col("latest.deaths").alias("latest_deaths"),
                change.alias("change"),
                col("latest.published_at").alias("revised_at"),
                (F.abs(change) * 100 > F.abs(first_deaths) * self._percent).alias(
                    "is_raised"
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._revised.commit(batch_df)

    def read(self) -> DataFrame:
        return self._revised.read().filter("is_raised").drop("is_raised")
