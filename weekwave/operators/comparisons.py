"""Seasonality metrics for comparing countries, months and points in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    day,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    make_date,
    max_by,
    median,
    rank,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from weekwave.functions.weeks import iso_monday
from weekwave.operators.ordering import latest
from weekwave.operators.profiles import compute_monthly_means, summarise_seasons
from weekwave.operators.totals import (
    COUNTRY_WEEK_KEY,
    readable,
    filter_total_rows,
    with_calendar,
)

RATE_BASE = 100_000

# Chi-squared critical value for eleven degrees of freedom at the 1% significance level.
FRIEDMAN_CRITICAL_VALUE = 24.725


def with_population(totals_df: DataFrame, populations_df: DataFrame) -> DataFrame:
    """Add the latest positive population as of each total's year, dropping unmatched totals.

    If a year has multiple estimates, the largest is used. The range condition is cheap because both sides are
    aggregated before the join, so their row counts per country are bounded by the date range.
    """
    periods_df = (
        populations_df.filter(col("population") > 0)
        .groupBy("country", "ref_year")
        .agg(F.max("population").alias("population"))
        .withColumn(
            "next_year",
            lead("ref_year").over(Window.partitionBy("country").orderBy("ref_year")),
        )
    )
    year = col("year")
    in_period = (col("ref_year") <= year) & (
        col("next_year").isNull() | (year < col("next_year"))
    )
    return (
        totals_df.join(periods_df, "country")
        .filter(in_period)
        .drop("ref_year", "next_year")
    )


def summarise_per_capita(totals_df: DataFrame, populations_df: DataFrame) -> DataFrame:
    """Compute the season summary of weekly deaths per 100,000 inhabitants, with the peak-to-trough ratio."""
    rates_df = with_population(totals_df, populations_df).withColumn(
        "rate", col("deaths").cast("double") * RATE_BASE / col("population")
    )
    return summarise_seasons(compute_monthly_means(rates_df, measure="rate")).select(
        "country",
        "max_season",
        col("max_value").alias("max_rate"),
        "min_season",
        col("min_value").alias("min_rate"),
        col("seasonality_index").alias("rate_index"),
        when(col("min_value") > 0, col("max_value") / col("min_value")).alias(
            "peak_ratio"
        ),
    )


def summarise_as_of_year_starts(
    feed_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute a point-in-time season summary for 1 January of each year, using only data published before then.

    The feed is scanned once and deduplicated to each week's year-end value for every year in which it changed.
    These versions are aggregated by month before being exploded across the as-of dates on which they were valid.
    """
    known_from = greatest(F.year("published_at") + 1, lit(first_year))
    published_df = (
        readable(filter_total_rows(feed_df))
        .withColumn("known_from", known_from)
        .filter(known_from <= last_year)
    )
    next_known_from = lead("known_from").over(
        Window.partitionBy(*COUNTRY_WEEK_KEY).orderBy("known_from")
    )
    versions_df = (
        latest(published_df, [*COUNTRY_WEEK_KEY, "known_from"], ["deaths"])
        .repartition("country")
        .withColumn("known_to", coalesce(next_known_from - 1, lit(last_year)))
    )
    monthly_df = (
        with_calendar(versions_df)
        .groupBy("country", "month", "known_from", "known_to")
        .agg(F.sum("deaths").alias("deaths"), count("*").alias("n_weeks"))
        .withColumn("new_year", explode(sequence("known_from", "known_to")))
        .groupBy(
            make_date("new_year", lit(1), lit(1)).alias("as_of"), "country", "month"
        )
        .agg(
            (F.sum("deaths") / F.sum("n_weeks")).alias("avg_deaths"),
            F.sum("n_weeks").alias("n_weeks"),
        )
    )
    return summarise_seasons(
        monthly_df,
        ("as_of", "country"),
        extras=[F.sum("n_weeks").cast("int").alias("n_weeks")],
    )


def prorate_monthly_totals(totals_df: DataFrame) -> DataFrame:
    """Compute deaths per calendar month, prorating each total evenly over the seven days of its ISO week."""
    monday = col("monday")
    days_this_month = least(datediff(last_day(monday), monday) + 1, lit(7))
    allocations = array(
        struct(
            trunc(monday, "month").alias("month_start"), days_this_month.alias("days")
        ),
        struct(
            date_add(last_day(monday), 1).alias("month_start"),
            (7 - days_this_month).alias("days"),
        ),
    )
    return (
        totals_df.withColumn("monday", iso_monday(col("year"), col("week_num")))
        .select("country", "deaths", inline(allocations))
        .filter(col("days") > 0)
        .groupBy("country", "month_start")
        .agg(
            (F.sum(col("deaths").cast("long") * col("days")) / 7).alias("deaths"),
            F.sum("days").cast("int").alias("days_covered"),
        )
        .withColumn("is_complete", col("days_covered") == day(last_day("month_start")))
    )


def compute_week_of_year_profile(totals_df: DataFrame) -> DataFrame:
    """Compute summary statistics of deaths per country and week number, across all years."""
    # Groups are small and scattered across partitions, so shuffling rows is cheaper than shuffling median buffers.
    return (
        totals_df.repartition("country", "week_num")
        .groupBy("country", "week_num")
        .agg(
            count("*").cast("int").alias("n_years"),
            avg("deaths").alias("mean_deaths"),
            median("deaths").alias("median_deaths"),
            F.min("deaths").alias("min_deaths"),
            F.max("deaths").alias("max_deaths"),
            stddev_samp("deaths").alias("stddev_deaths"),
            max_by("year", struct("deaths", -col("year"))).alias("max_year"),
        )
    )


def compute_season_consistency(totals_df: DataFrame) -> DataFrame:
    """Run Friedman's test on each country's complete years to check whether its months rank consistently.

    Noise alone can give a small area a large seasonality index, but not a consistent ranking. ``concordance`` is
    Kendall's W, from 0 for unrelated rankings to 1 for identical ones. Every country gets a row; the statistics are
    null if it has fewer than two complete years (``n_years``) or a constant series.
    """
    year_window = Window.partitionBy("country", "year")
    rank_window = year_window.orderBy("avg_deaths")
    # Assign tied months their average rank, then centre on the mean rank of 6.5.
    centred_rank = (rank().over(rank_window) + count("*").over(rank_window)) / 2 - 6.5
    rank_sums_df = (
        compute_monthly_means(totals_df.repartition("country"), ("country", "year"))
        .withColumn("rank", when(count("*").over(year_window) == 12, centred_rank))
        .groupBy("country", "month")
        .agg(
            count("rank").alias("years"),
            F.sum("rank").alias("total"),
            F.sum(col("rank") ** 2).alias("squares"),
        )
    )
    concordance = try_divide(
        F.sum(col("total") ** 2), F.sum(col("years") * col("squares"))
    )
    return (
        rank_sums_df.groupBy("country")
        .agg(
            F.max("years").cast("int").alias("n_years"),
            when(F.max("years") > 1, concordance).alias("concordance"),
        )
        .withColumn("chi_squared", 11 * col("n_years") * col("concordance"))
        .withColumn("is_seasonal", col("chi_squared") > FRIEDMAN_CRITICAL_VALUE)
    )
