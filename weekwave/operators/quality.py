"""Data quality checks on the feed: values lost in lenient parsing, and inconsistencies between published counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    max_by,
    min_by,
    struct,
    when,
)

from weekwave.functions.cells import cell_class, count_of
from weekwave.functions.id_bits import bitmap_bit_mask, bitmap_word_index
from weekwave.functions.weeks import is_iso_week
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import PUBLICATION_ORDER, latest
from weekwave.operators.totals import CELL_KEY, COUNTRY_WEEK_KEY, readable

SEXES = {"F": "female", "M": "male", "T": "total"}
CELL_CLASSES = ("null", "readable", "marker", "flagged", "other")


def rejection_reason() -> Column:
    """Return the first validation rule that a feed row fails, or null if the row is valid."""
    count = count_of(col("deaths"))
    rules = {
        # All whitespace sorts before "!", so the comparison short-circuits the regex for nearly every code.
        "no_country": (col("country") >= "!") | col("country").rlike(r"\S"),
        "bad_sex": col("sex").isin(*SEXES),
        "bad_week": is_iso_week(col("week_label")),
        "no_value": col("deaths").isNotNull(),
    }
    # Check the valid case first, so that a valid count is parsed only once.
    count_error = (
        when(count >= 0, None).when(count.isNull(), "unreadable").otherwise("negative")
    )
    return coalesce(
        *(
            when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in rules.items()
        ),
        count_error,
    )


def profile_data_quality(feed_df: DataFrame) -> DataFrame:
    """Return each country's row count, duplicate count, rows per ``cell_class`` and most common unparseable value."""
    value_counts_df = (
        feed_df.withColumn("class", cell_class(col("deaths")))
        .withColumn("text", when(col("class") != "readable", col("deaths")))
        .groupBy("country", "class", "text", bitmap_word_index())
        .agg(
            F.count("*").alias("n_rows"),
            bit_count(bit_or(bitmap_bit_mask())).alias("n_cells"),
        )
        .groupBy("country", "class", "text")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_cells").alias("n_cells"))
    )
    n_rows = col("n_rows")
    return value_counts_df.groupBy("country").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(n_rows - col("n_cells")).alias("n_repeats"),
        *(
            F.sum(when(col("class") == name, n_rows).otherwise(0)).alias(f"n_{name}")
            for name in CELL_CLASSES
        ),
        min_by("text", when(col("text").isNotNull(), struct(-n_rows, "text"))).alias(
            "top_unreadable"
        ),
    )


def find_sex_total_mismatches(feed_df: DataFrame) -> DataFrame:
    """Return the weeks whose latest female and male counts do not sum to the latest total."""
    counts_df = readable(
        filter_not_null(feed_df, *COUNTRY_WEEK_KEY).filter(col("sex").isin(*SEXES))
    )
    latest_by_sex = (
        max_by("deaths", when(col("sex") == code, struct(*PUBLICATION_ORDER))).alias(
            name
        )
        for code, name in SEXES.items()
    )
    return (
        counts_df.groupBy(*COUNTRY_WEEK_KEY)
        .agg(*latest_by_sex)
        .withColumn(
            "difference", col("total").cast("long") - col("female") - col("male")
        )
        .filter(col("difference") != 0)
    )


def find_snapshot_mismatches(
    snapshot_cells_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return the cells whose maximum count in the unpivoted snapshot differs from their latest count in the feed."""
    keys = list(CELL_KEY)
    snapshot_df = (
        readable(filter_not_null(snapshot_cells_df, *keys))
        .groupBy(*keys)
        .agg(F.max("deaths").alias("snapshot_deaths"))
    )
    latest_df = latest(
        readable(filter_not_null(feed_df, *keys)), keys, ["deaths"]
    ).withColumnRenamed("deaths", "feed_deaths")
    snapshot_col = col("snapshot_deaths")
    feed_col = col("feed_deaths")
    status = (
        when(feed_col.isNull(), "snapshot_only")
        .when(snapshot_col.isNull(), "feed_only")
        .otherwise("differs")
    )
    return (
        snapshot_df.join(latest_df, keys, "full")
        .filter(~snapshot_col.eqNullSafe(feed_col))
        .withColumn("status", status)
    )
