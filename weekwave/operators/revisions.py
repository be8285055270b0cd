"""Build the revision history of each cell and compare first-published totals with final ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    left,
    length,
    max_by,
    median,
    row_number,
    struct,
    to_date,
    when,
)

from weekwave.functions.weeks import iso_monday
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import (
    PUBLICATION_ORDER,
    filter_by_keys,
    with_offset_value,
    with_row_number,
)
from weekwave.operators.totals import (
    CELL_KEY,
    COUNTRY_WEEK_KEY,
    readable,
    filter_total_rows,
    with_calendar,
)
from weekwave.workspace import checkpoint_dataframe

PROVISIONAL_FLAG = " p"

# A cell is a hot key, too large for one window partition, when it reaches both this row count and this share of the feed.
HOT_CELL_ROWS = 100_000
HOT_CELL_SHARE = 1e-5

# The sample is sized so that a cell at the hot-key threshold appears this often on average.
_SAMPLES_PER_HOT_CELL = 100


def _find_hot_cells(df: DataFrame, min_rows: float) -> DataFrame:
    """Find cells with roughly ``min_rows`` rows or more by sampling. Misclassification affects only performance."""
    fraction = min(1.0, _SAMPLES_PER_HOT_CELL / min_rows)
    sample_counts = (
        df.select(*CELL_KEY).sample(fraction, seed=0).groupBy(*CELL_KEY).count()
    )
    return checkpoint_dataframe(
        sample_counts.filter(col("count") >= min_rows * fraction).select(*CELL_KEY)
    )


def _build_versions_by_window(df: DataFrame) -> DataFrame:
    """Build cell versions with one shuffle and one sort. A single task processes all rows of a cell."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(*PUBLICATION_ORDER)
    return (
        df.withColumn("before", lag(struct("deaths")).over(cell_window))
        .filter(~col("before").eqNullSafe(struct("deaths")))
        .withColumns(
            {
                "version_no": row_number().over(cell_window),
                "valid_to": lead("published_at").over(cell_window),
            }
        )
        .drop("before")
    )


def _build_versions_by_row_number(df: DataFrame) -> DataFrame:
    """Build the same versions from range-partitioned row numbers, which spread a hot cell over many tasks."""
    order_by = [*CELL_KEY, *PUBLICATION_ORDER]
    lagged = with_offset_value(
        with_row_number(df.distinct(), order_by),
        CELL_KEY,
        -1,
        struct("deaths"),
        "before",
    )
    changes = with_row_number(
        lagged.filter(~col("before").eqNullSafe(struct("deaths"))).select(df.columns),
        order_by,
    )
    cell_key = struct(*CELL_KEY).alias("cell")
    first_positions = changes.groupBy(cell_key).agg(
        F.min("position").alias("first_position")
    )
    return (
        with_offset_value(changes, CELL_KEY, 1, col("published_at"), "valid_to")
        .select("*", cell_key)
        .join(broadcast(first_positions), "cell")
        .withColumn(
            "version_no", (col("position") - col("first_position") + 1).cast("int")
        )
        .drop("cell", "position", "first_position")
    )


def revision_history(feed: DataFrame, hot_cell_rows: int = HOT_CELL_ROWS) -> DataFrame:
    """Return one row per cell version (SCD Type 2), starting a version whenever the published text changes.

    Duplicate deliveries and unchanged values do not start a version. Hot cells are detected by sampling and bypass
    the window; at most about ``1 / HOT_CELL_SHARE`` cells can be hot, which bounds the broadcast size.
    """
    publications = filter_not_null(feed, *COUNTRY_WEEK_KEY).select(
        *CELL_KEY, *PUBLICATION_ORDER, "deaths"
    )
    hot_cells = _find_hot_cells(
        publications, max(hot_cell_rows, feed.count() * HOT_CELL_SHARE)
    )
    if hot_cells.isEmpty():
        versions = _build_versions_by_window(publications)
    else:
        non_hot_versions = _build_versions_by_window(
            filter_by_keys(publications, broadcast(hot_cells), "left_anti")
        )
        versions = non_hot_versions.unionByName(
            _build_versions_by_row_number(
                filter_by_keys(publications, broadcast(hot_cells))
            )
        )
    valid_from = col("published_at").alias("valid_from")
    return versions.select(
        "cell_id", *CELL_KEY, "version_no", "deaths", valid_from, "valid_to"
    )


def get_first_and_latest_totals(feed: DataFrame) -> DataFrame:
    """Return the first and latest total per country and ISO week, with the first's provisional flag and delay."""
    cell_text = col("deaths")
    is_provisional = col("is_provisional")
    unflagged_text = when(
        is_provisional, left(cell_text, length(cell_text) - len(PROVISIONAL_FLAG))
    ).otherwise(cell_text)
    publications = filter_total_rows(feed).withColumn(
        "is_provisional", cell_text.endswith(PROVISIONAL_FLAG)
    )
    totals = (
        readable(publications.withColumn("deaths", unflagged_text))
        .groupBy(*COUNTRY_WEEK_KEY)
        .agg(
            F.min(struct(*PUBLICATION_ORDER, "deaths", "is_provisional")).alias(
                "first"
            ),
            max_by("deaths", struct(*PUBLICATION_ORDER)).alias("final_deaths"),
        )
    )
    return with_calendar(totals).select(
        *COUNTRY_WEEK_KEY,
        "year",
        col("first.deaths").alias("first_deaths"),
        "final_deaths",
        "first.is_provisional",
        datediff(
            to_date("first.published_at"), iso_monday(col("year"), col("week_num"))
        ).alias("delay_days"),
    )


def compute_timeliness(feed: DataFrame) -> DataFrame:
    """Compute the median reporting delay, in days from each week's Monday, and revision metrics per country and year.

    ``completeness`` is the ratio of first-published deaths to final deaths.
    """
    final_sum = F.sum("final_deaths")
    return (
        get_first_and_latest_totals(feed)
        .repartition("country", "year")
        .groupBy("country", "year")
        .agg(
            count("*").alias("n_weeks"),
            median("delay_days").alias("median_delay_days"),
            count_if("is_provisional").alias("n_provisional"),
            count_if(col("first_deaths") != col("final_deaths")).alias("n_revised"),
            when(final_sum > 0, F.sum("first_deaths") / final_sum).alias(
                "completeness"
            ),
        )
    )
