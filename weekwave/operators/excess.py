"""Excess deaths over the seasonal baseline. Every function takes the output of ``get_latest_weekly_totals``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from weekwave.functions.seasons import SEASONS, comparable
from weekwave.functions.weeks import iso_label

BASELINE_YEARS = 5
MIN_BASELINE_YEARS = 3


def compute_excess_winter_deaths(totals_df: DataFrame) -> DataFrame:
    """Compute winter deaths in excess of the non-winter mean for each July-to-June year, ranked per country."""
    is_winter = col("month").isin(*SEASONS["Winter"])
    winter_deaths = when(is_winter, col("deaths"))
    other_deaths = when(~is_winter, col("deaths"))
    winter_year = col("year") + (col("month") >= 7).cast("int")
    severity_window = Window.partitionBy("country").orderBy(
        comparable(col("excess_deaths")).desc(), "winter_year"
    )
    return (
        totals_df.groupBy("country", winter_year.alias("winter_year"))
        .agg(
            count(winter_deaths).cast("int").alias("winter_weeks"),
            count(other_deaths).cast("int").alias("other_weeks"),
            avg(winter_deaths).alias("winter_mean"),
            avg(other_deaths).alias("other_mean"),
        )
        .filter((col("winter_weeks") > 0) & (col("other_weeks") > 0))
        .withColumn(
            "excess_deaths",
            (col("winter_mean") - col("other_mean")) * col("winter_weeks"),
        )
        .withColumn("severity_rank", row_number().over(severity_window))
    )


def _with_baseline(totals_df: DataFrame) -> DataFrame:
    """Add the sum, count and mean of the same week's totals in prior years, and the ``excess`` over that mean.

    Week 53 shares the window of week 52: it is compared with that week's baseline but does not contribute to it.
    """
    baseline_window = (
        Window.partitionBy("country", "norm_week")
        .orderBy("year")
        .rangeBetween(-BASELINE_YEARS, -1)
    )
    regular_week_deaths = when(col("week_num") <= 52, col("deaths"))
    n_baseline = col("n_baseline")
    return (
        totals_df.repartition("country")
        .withColumn("norm_week", least("week_num", lit(52)))
        .withColumns(
            {
                "baseline_sum": F.sum(regular_week_deaths).over(baseline_window),
                "n_baseline": count(regular_week_deaths)
                .over(baseline_window)
                .cast("int"),
            }
        )
        .withColumn(
            "baseline",
            when(n_baseline >= MIN_BASELINE_YEARS, col("baseline_sum") / n_baseline),
        )
        .withColumn("excess", col("deaths") - col("baseline"))
    )


def compute_weekly_excess(totals_df: DataFrame) -> DataFrame:
    """Compare each total with the same week's mean over the previous five years, requiring at least three of them."""
    excess_pct = when(col("baseline") > 0, 100 * col("excess") / col("baseline"))
    return _with_baseline(totals_df).select(
        "country",
        "week_label",
        "deaths",
        "n_baseline",
        "baseline",
        "excess",
        excess_pct.alias("excess_pct"),
    )


def excess_episodes(
    totals_df: DataFrame, threshold_pct: int = 10, min_weeks: int = 3
) -> DataFrame:
    """Find runs of at least ``min_weeks`` consecutive ISO weeks more than ``threshold_pct`` percent above baseline."""
    # Use integer arithmetic so that floating-point error cannot flag a week that is exactly at the threshold.
    is_high = col("deaths").cast("long") * col("n_baseline") * 100 > col(
        "baseline_sum"
    ) * (100 + threshold_pct)
    run_id = col("week_index") - row_number().over(
        Window.partitionBy("country").orderBy("week_index")
    )
    return (
        _with_baseline(totals_df)
        .filter((col("baseline") > 0) & is_high)
        .withColumn("run", run_id)
        .groupBy("country", "run")
        .agg(
            iso_label(F.min("week_index")).alias("first_week"),
            iso_label(F.max("week_index")).alias("last_week"),
            count("*").cast("int").alias("n_weeks"),
            F.sum("excess").alias("excess"),
            max_by("week_label", struct("deaths", -col("week_index"))).alias(
                "peak_week"
            ),
        )
        .filter(col("n_weeks") >= min_weeks)
        .drop("run")
    )
