"""Exactly-once feed ingestion and daily publication metrics.

Duplicates can arrive years after the original, so seen IDs never expire. They are kept in a bitmap, one bit per ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    pmod,
    quarter,
    shiftright,
    to_date,
    when,
    year,
)

from weekwave.functions.cells import count_of
from weekwave.functions.id_bits import bitmap_bit_mask, bitmap_word_index
from weekwave.functions.weeks import week_date
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.repeats import sample_key_counts, deduplicate_publications
from weekwave.operators.reshape import parse_cells
from weekwave.sources.stored_table import StoredTable, keep_latest
from weekwave.streaming.job import StreamJob
from weekwave.workspace import persisted

# A count is late when it is published more than this many days after its week.
LATE_AFTER_DAYS = 60

# Contiguous ranges of bitmap words are assigned round-robin to this many partitions.
_ID_PARTITIONS = 1024


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(bit_or("bits").alias("bits"))


class CellIngest(StreamJob):
    """Append each publication that has a cell value to a typed table exactly once.

    The seen-ID bitmap is partitioned into ranges of ``2 ** range_bits`` words, so a late row reads one old partition.
    """

    def __init__(self, spark: SparkSession, folder: str, range_bits: int = 12):
        super().__init__(spark, folder)
        self._cells = StoredTable(
            spark,
            f"{folder}/cells",
            "cell_id bigint, country string, sex string, week_label string, published_at timestamp_ntz, "
            "deaths int, date date, month int",
        )
        partition_expr = pmod(shiftright("word", range_bits), lit(_ID_PARTITIONS))
        self._seen = StoredTable(
            spark,
            f"{folder}/seen_ids",
            "word bigint, bits bigint",
            _merge_bitmap_words,
            partition_expr,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "cell_id",
            "country",
            "sex",
            "week_label",
            "published_at",
            "deaths",
            bitmap_word_index(),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit rows before their IDs. A replayed batch skips the committed rows and only rewrites the IDs.
        is_new = coalesce("bits", lit(0)).bitwiseAND(bitmap_bit_mask()) == 0
        id_bits_df = filter_not_null(parse_cells(batch_df), "cell_id").select(
            "word", bitmap_bit_mask().alias("bits")
        )
        with persisted(batch_df), persisted(
            _merge_bitmap_words(id_bits_df)
        ) as bitmap_df:
            seen_df = self._seen.read(within=bitmap_df.select("word"))
            key_counts = sample_key_counts(batch_df, ["cell_id"])
            # Deduplication, the join and the write share a single shuffle on the word index.
            deduplicated_df = deduplicate_publications(
                batch_df, key_counts.n_rows, key_counts
            )
            new_rows_df = deduplicated_df.join(
                seen_df.hint("shuffle_hash"), "word", "left"
            ).filter(is_new)
            self._cells.commit(parse_cells(new_rows_df), batch_id, rebalance=False)
            # The rows for all these IDs are now committed, and setting a bit is idempotent.
            self._seen.commit(bitmap_df)

    def read(self) -> DataFrame:
        return self._cells.read()


class DailyPublications(StreamJob):
    """Count rows and distinct cells per publication day, including how many cells are unparseable, undated or late."""

    _COUNTED = ("cells", "unreadable", "undated", "late")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._words = StoredTable(
            spark,
            f"{folder}/words",
            "published_on date, word bigint, n_rows bigint, cells bigint, unreadable bigint, undated bigint, "
            "late bigint, max_delay_days int",
            keep_latest(["published_on", "word"]),
            year("published_on") * 10 + quarter("published_on"),
        )
        self._days = StoredTable(
            spark,
            f"{folder}/days",
            "published_on date, n_rows bigint, n_cells bigint, n_unreadable bigint, n_undated bigint, "
            "n_late bigint, max_delay_days int",
            keep_latest(["published_on"]),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        cell, delay = col("deaths"), col("delay")
        conditions = (
            lit(True),
            cell.isNotNull() & count_of(cell).isNull(),
            delay.isNull(),
            delay > LATE_AFTER_DAYS,
        )
        return (
            stream_df.withColumn("published_on", to_date("published_at"))
            .withColumn("delay", datediff("published_on", week_date(col("week_label"))))
            .groupBy("published_on", bitmap_word_index())
            .agg(
                count("*").alias("n_rows"),
                *(
                    bit_or(when(cond, bitmap_bit_mask()).otherwise(0)).alias(name)
                    for name, cond in zip(self._COUNTED, conditions)
                ),
                F.max(delay).alias("max_delay_days"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_days_df = self._words.commit(batch_df).select("published_on")
        self._days.commit(
            self._words.read(within=updated_days_df)
            .groupBy("published_on")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *(F.sum(bit_count(name)).alias(f"n_{name}") for name in self._COUNTED),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )

    def read(self) -> DataFrame:
        return self._days.read()
