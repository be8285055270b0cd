"""Incrementally maintained tables, updated one batch at a time.

Each class has ``apply`` to merge a batch and ``read`` to load the table. Conflicts are resolved by publication time,
never by arrival time, so ``apply`` is idempotent and accepts out-of-order batches. After a failure, retry the
interrupted batch. ``buckets`` is the number of hash partitions by country and must not change for an existing folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from weekwave.functions.cells import count_of
from weekwave.functions.weeks import week_date
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import PUBLICATION_ORDER, latest
from weekwave.operators.releases import (
    FILE_POSITION_COLUMNS,
    RELEASE_ORDER,
    prune_lines_by_files,
    extract_release_cells,
)
from weekwave.operators.totals import CELL_KEY, COUNTRY_WEEK_KEY
from weekwave.sources.stored_table import BUCKETS, StoredTable, hash_bucket, keep_latest
from weekwave.workspace import persisted

_CELL_SCHEMA = "country string, sex string, week_label string, deaths string"
_PUBLISHED_CELL_SCHEMA = f"{_CELL_SCHEMA}, cell_id bigint, published_at timestamp_ntz"
_KEEP_LATEST_PUBLICATION = keep_latest(CELL_KEY, PUBLICATION_ORDER)


class CurrentCells:
    """The latest raw value of every cell in the feed.

    A withdrawal is stored as a tombstone (a row with null ``deaths``). It is filtered out on read and
    prevents an older, late-arriving publication from restoring the cell.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self._cells = StoredTable(
            spark,
            folder,
            _PUBLISHED_CELL_SCHEMA,
            _KEEP_LATEST_PUBLICATION,
            hash_bucket("country", buckets),
            key=CELL_KEY,
        )

    def apply(self, batch: DataFrame) -> None:
        self._cells.upsert(filter_not_null(batch, *COUNTRY_WEEK_KEY))

    def read(self) -> DataFrame:
        return filter_not_null(self._cells.read(), "deaths")


class CurrentMonthlyMeans:
    """Monthly means over the current cells. Each batch recomputes only the affected country-months.

    Cells are partitioned by month and bucket, so a batch of recent weeks scans only a few partitions.
    """

    _KEY = ("country", "month")

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 4):
        bucket = hash_bucket("country", buckets)
        partition_expr = zeroifnull("month") * buckets + bucket
        self._cells = StoredTable(
            spark,
            f"{folder}/cells",
            f"{_PUBLISHED_CELL_SCHEMA}, month int",
            _KEEP_LATEST_PUBLICATION,
            partition_expr,
            key=CELL_KEY,
        )
        self._means = StoredTable(
            spark,
            f"{folder}/monthly",
            "country string, month int, n_cells bigint, n_counts bigint, avg_deaths double",
            keep_latest(self._KEY),
            bucket,
        )

    def apply(self, batch: DataFrame) -> None:
        month = F.month(week_date(col("week_label")))
        upserted_cells = self._cells.upsert(batch.withColumn("month", month))
        death_count = count_of(col("deaths"))
        agg_exprs = (
            count("deaths").alias("n_cells"),
            count(death_count).alias("n_counts"),
            avg(death_count).alias("avg_deaths"),
        )
        # At most 13 rows per country, regardless of batch size.
        with persisted(upserted_cells.select(*self._KEY).distinct()) as affected_keys:
            self._means.commit(
                self._cells.read(within=affected_keys)
                .groupBy(*self._KEY)
                .agg(*agg_exprs)
            )

    def read(self) -> DataFrame:
        return self._means.read().filter(col("n_cells") > 0).drop("n_cells")


class ReleasedCells:
    """The latest raw value of every cell across overlapping CSV releases, with a ledger of loaded files."""

    _ORDER = (*RELEASE_ORDER, *FILE_POSITION_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self._cells = StoredTable(
            spark,
            f"{folder}/cells",
            f"{_CELL_SCHEMA}, file_id bigint, published_at timestamp_ntz, line_no bigint, field_no int",
            keep_latest(CELL_KEY, self._ORDER),
            hash_bucket("country", buckets),
        )
        self._ledger = StoredTable(spark, f"{folder}/loaded_files", "file_id bigint")

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Load the ``files`` not yet in the ledger. Cells are committed first, so a partial failure is safe to retry."""
        pending_files = files.select(*RELEASE_ORDER).join(
            self.loaded_files(), "file_id", "left_anti"
        )
        cells = filter_not_null(
            extract_release_cells(
                prune_lines_by_files(pending_files, lines), pending_files
            ),
            "country",
        )
        self._cells.commit(
            latest(cells, CELL_KEY, ["deaths", *self._ORDER], self._ORDER)
        )
        self._ledger.commit(pending_files.select("file_id").distinct())

    def loaded_files(self) -> DataFrame:
        return self._ledger.read()

    def read(self) -> DataFrame:
        return self._cells.read().select(*CELL_KEY, "deaths", "file_id")
