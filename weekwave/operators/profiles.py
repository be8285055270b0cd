"""Monthly and seasonal profiles, and the peak-and-trough summary.

Only ``compute_monthly_means`` reads the observations, and partial aggregation reduces each partition to at most
thirteen rows per key before the shuffle. All downstream steps work on those aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    lag,
    monotonically_increasing_id,
    month,
    try_divide,
    when,
)

from weekwave.functions.cells import count_of
from weekwave.functions.seasons import (
    ANOMALY_THRESHOLD,
    SEASONS,
    SeasonCalendar,
    comparable,
    is_anomaly,
    peak,
    season_of,
    season_values,
    trough,
)
from weekwave.functions.weeks import (
    is_iso_week,
    iso_monday,
    week_start,
    parse_year_and_week,
)
from weekwave.operators.reshape import drop_missing

PREVIEW_ROWS = 20


def compute_monthly_means(
    df: DataFrame, keys: Sequence[str] = ("country",), measure: str = "deaths"
) -> DataFrame:
    """Compute the mean *weekly* count (``avg_deaths``) and ``n_counts`` per key and calendar month, across years."""
    return df.groupBy(*keys, "month").agg(
        count(measure).alias("n_counts"), avg(measure).alias("avg_deaths")
    )


def compute_seasonal_means(
    monthly_df: DataFrame,
    keys: Sequence[str] = ("country",),
    seasons: SeasonCalendar = SEASONS,
) -> DataFrame:
    """Average the monthly means per season. Months are weighted equally, regardless of their number of weeks."""
    season = season_of(col("month"), seasons).alias("season")
    return monthly_df.groupBy(*keys, season).agg(
        avg("avg_deaths").alias("season_avg_deaths")
    )


def pivot_seasons(
    monthly_df: DataFrame,
    keys: Sequence[str] = ("country",),
    seasons: SeasonCalendar = SEASONS,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per key with any ``extras`` aggregates, a column per season and the ``season_values`` pairs."""
    season_means = (
        avg(when(col("month").isin(*months), col("avg_deaths"))).alias(name)
        for name, months in seasons.items()
    )
    return (
        monthly_df.groupBy(*keys)
        .agg(*extras, *season_means)
        .withColumn("season_values", season_values(seasons))
    )


def summarise_seasons(
    monthly_df: DataFrame,
    keys: Sequence[str] = ("country",),
    seasons: SeasonCalendar = SEASONS,
    threshold: float = ANOMALY_THRESHOLD,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return each key's peak and trough season, their difference (``seasonality_index``) and the anomaly flag.

    Keys with no season values are kept, with nulls. If only one season has a value, it is both peak and trough.
    """
    season_pairs = col("season_values")
    seasonality_index = col("peak.value") - col("trough.value")
    return (
        pivot_seasons(monthly_df, keys, seasons, extras)
        .withColumns({"peak": peak(season_pairs), "trough": trough(season_pairs)})
        .withColumns(
            {
                "max_season": col("peak.season"),
                "max_value": col("peak.value"),
                "min_season": col("trough.season"),
                "min_value": col("trough.value"),
                "seasonality_index": seasonality_index,
                "is_anomaly": is_anomaly(seasonality_index, threshold),
            }
        )
        .drop("peak", "trough", "season_values", *seasons)
    )


def summarise_by_year(parsed_df: DataFrame) -> DataFrame:
    """Compute the season summary per country and calendar year, flagging year-over-year changes in peak season."""
    keys = ("country", "year")
    summary_df = summarise_seasons(
        compute_monthly_means(parsed_df.withColumn("year", F.year("date")), keys), keys
    )
    window = Window.partitionBy("country").orderBy("year")
    prev_peak = when(
        lag("year").over(window) == col("year") - 1, lag("max_season").over(window)
    )
    return summary_df.withColumn("peak_changed", col("max_season") != prev_peak)


def compute_monthly_range(
    monthly_df: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Return each key's maximum and minimum monthly mean and their difference."""
    return (
        monthly_df.groupBy(*keys)
        .agg(F.max("avg_deaths").alias("max_avg"), F.min("avg_deaths").alias("min_avg"))
        .withColumn("seasonality_index", col("max_avg") - col("min_avg"))
    )


def compare_week_date_conventions(cells_df: DataFrame) -> DataFrame:
    """Compare monthly means using default week start dates and ISO Mondays, and count the rows that change month."""
    week_label = col("week_label")
    year, week = parse_year_and_week(week_label)
    month_pairs_df = (
        drop_missing(cells_df)
        .filter(is_iso_week(week_label))
        .withColumn("deaths", count_of(col("deaths")))
        .groupBy(
            "country",
            month(week_start(year, week)).alias("default_month"),
            month(iso_monday(year, week)).alias("iso_month"),
        )
        .agg(
            F.sum("deaths").alias("total"),
            count("deaths").alias("n_counts"),
            count("*").alias("n_rows"),
        )
    )
    is_default_month = col("month") == col("default_month")
    is_iso_month = col("month") == col("iso_month")

    def mean_if(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("total"))),
            F.sum(when(condition, col("n_counts"))),
        )

    return (
        month_pairs_df.withColumn(
            "month", explode(array_distinct(array("default_month", "iso_month")))
        )
        .groupBy("country", "month")
        .agg(
            mean_if(is_default_month).alias("avg_deaths"),
            mean_if(is_iso_month).alias("iso_avg_deaths"),
            F.sum(
                when(is_default_month & ~is_iso_month, col("n_rows")).otherwise(0)
            ).alias("n_moved"),
        )
    )


def monthly_sort_order() -> list[Column]:
    """Return the sort order for the monthly table."""
    return [asc_nulls_first("country"), asc_nulls_first("month")]


def seasonality_sort_order() -> list[Column]:
    """Return the sort order for summaries: seasonality index descending, then country, with nulls last."""
    return [
        comparable(col("seasonality_index")).desc_nulls_last(),
        asc_nulls_last("country"),
    ]


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each partition keeps only its local top rows."""
    # A sort followed by a limit produces a single partition, so these IDs are consecutive from 0.
    position = (monotonically_increasing_id() + 1).cast("int").alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
