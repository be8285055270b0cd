"""Monthly means per provider, replaced whenever a newer release arrives from that provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekwave.operators.ordering import latest
from weekwave.operators.profiles import compute_monthly_means
from weekwave.operators.releases import (
    RELEASE_ORDER,
    prune_lines_by_files,
    extract_release_cells,
    filter_valid_files,
)
from weekwave.operators.reshape import parse_cells
from weekwave.sources.stored_table import StoredTable
from weekwave.sources.tables import SCHEMAS
from weekwave.streaming.job import StreamJob


def _keep_latest_release(rows: DataFrame) -> DataFrame:
    """Return all rows of each provider's latest release, from the most recent commit that wrote it."""
    version_cols = [*RELEASE_ORDER, "commit"]
    latest_markers_df = latest(
        rows.filter(col("n_counts").isNull()), ["provider"], version_cols, version_cols
    )
    return rows.join(latest_markers_df, ["file_id", "commit"], "left_semi")


class ProviderMonthlyMeans(StreamJob):
    """Consume a stream of ``extract_files`` rows whose lines are already fully written to ``lines_path``.

    Each release is stored with a marker row whose ``n_counts`` is null, so even an empty release supersedes
    the previous one. The marker is committed together with the means, so each provider is updated atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, lines_path: str):
        super().__init__(spark, folder)
        self._lines_path = lines_path
        self._means = StoredTable(
            spark,
            f"{folder}/monthly",
            "provider string, country string, month int, file_id bigint, avg_deaths double, n_counts bigint, "
            "published_at timestamp_ntz",
            _keep_latest_release,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = prune_lines_by_files(
            batch_df,
            self.spark.read.schema(SCHEMAS["extract_lines"]).parquet(self._lines_path),
        )
        releases_df = latest(
            filter_valid_files(batch_df, lines_df),
            ["provider"],
            RELEASE_ORDER,
            RELEASE_ORDER,
        )
        means_df = compute_monthly_means(
            parse_cells(extract_release_cells(lines_df, releases_df)),
            [*releases_df.columns, "country"],
        )
        self._means.commit(means_df.unionByName(releases_df, allowMissingColumns=True))

    def read(self) -> DataFrame:
        return (
            self._means.read()
            .filter(col("n_counts").isNotNull())
            .drop("n_counts", "published_at")
        )
