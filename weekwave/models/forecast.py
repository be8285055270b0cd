"""A one-year forecast based on the recent level, a damped trend and a multiplicative weekly profile.

Every component is estimated with a median, so the forecast is robust to epidemics and data entry errors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    format_string,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    median,
    overlay,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from weekwave.functions.arrays import median_of_sorted
from weekwave.operators.totals import COUNTRY_WEEK_KEY
from weekwave.workspace import checkpoint_dataframe

FORECAST_WEEKS = 52

# The weekly profile is smoothed over this many weeks on each side, with triangular weights.
PROFILE_WINDOW_RADIUS = 3

# The fraction of historical yearly growth that is expected to continue.
TREND_DAMPING = 0.5


def _weekly_profile(history: DataFrame) -> DataFrame:
    """Compute each country's ``factors``: a map from week number to that week's typical ratio to the yearly median."""
    year_window = Window.partitionBy("country", "year")
    offset = col("offset")
    weight = PROFILE_WINDOW_RADIUS + 1 - F.abs(offset)
    return (
        history.withColumns(
            {
                "year_level": median("size").over(year_window),
                "year_weeks": count("*").over(year_window),
            }
        )
        .filter(col("year_weeks") >= FORECAST_WEEKS * 2 / 3)
        .groupBy("country", "week_num")
        .agg(
            median(col("size") / col("year_level")).cast("decimal(20,9)").alias("ratio")
        )
        .withColumn(
            "offset",
            explode(sequence(lit(-PROFILE_WINDOW_RADIUS), lit(PROFILE_WINDOW_RADIUS))),
        )
        .groupBy(
            "country",
            (pmod(col("week_num") + offset - 1, lit(FORECAST_WEEKS)) + 1).alias(
                "week_num"
            ),
        )
        .agg(
            (F.sum(col("ratio") * weight).cast("double") / F.sum(weight)).alias(
                "factor"
            )
        )
        .filter(col("factor") > 0)
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("week_num", "factor"))).alias(
                "factors"
            )
        )
    )


def _seasonal_factor(week_num: Column) -> Column:
    return coalesce(try_element_at(col("factors"), week_num), lit(1.0))


def _summarise_recent_history(history: DataFrame) -> DataFrame:
    """Return each country's latest 52 weekly totals, their median time in years, and its median yearly log growth."""
    week_window = Window.partitionBy("country", "week_num").orderBy("year")
    years_apart = col("year") - lag("year").over(week_window)
    growth = log(col("size") / lag("size").over(week_window)) / years_apart
    recency_rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("year"), desc("week_num"))
    )
    is_recent = col("age") <= FORECAST_WEEKS
    return (
        history.withColumns({"growth": growth, "age": recency_rank})
        .groupBy("country")
        .agg(
            collect_list(when(is_recent, struct("week_num", "size"))).alias("recent"),
            median(
                when(is_recent, col("year") + col("week_num") / FORECAST_WEEKS)
            ).alias("recent_time"),
            coalesce(median("growth"), lit(0.0)).alias("growth"),
            count("*").alias("n_weeks"),
            F.max("year").alias("last_year"),
        )
    )


def forecast_year(totals: DataFrame, year: int, min_weeks: int = 104) -> DataFrame:
    """Forecast weeks 1-52 of ``year`` using only earlier data, for countries that reported in the previous year."""
    # Add one to every count, and subtract it from the forecast, so ratios are defined for weeks with zero deaths.
    history = (
        totals.filter(col("year") < year)
        .select(
            "country",
            "year",
            "week_num",
            (greatest("deaths", lit(0)) + 1.0).alias("size"),
        )
        .repartition("country")
    )
    week = col("week_num")
    years_ahead = least(year + week / FORECAST_WEEKS - col("recent_time"), lit(2.0))
    shifted_forecast = (
        col("level")
        * exp(TREND_DAMPING * col("growth") * years_ahead)
        * _seasonal_factor(week)
    )
    return (
        _summarise_recent_history(history)
        .filter((col("n_weeks") >= min_weeks) & (col("last_year") == year - 1))
        .join(_weekly_profile(history), "country", "left")
        .withColumn(
            "adjusted",
            sort_array(
                transform(
                    "recent",
                    lambda row: row["size"] / _seasonal_factor(row["week_num"]),
                )
            ),
        )
        .withColumn("level", median_of_sorted(col("adjusted")))
        .withColumn("week_num", explode(sequence(lit(1), lit(FORECAST_WEEKS))))
        .select(
            "country",
            format_string(f"{year:04d}-W%02d", week).alias("week_label"),
            greatest(shifted_forecast - 1, lit(0.0)).alias("forecast"),
        )
    )


def backtest_forecast(totals: DataFrame, year: int) -> DataFrame:
    """Join ``forecast_year`` with the ``actual`` total and a ``naive`` baseline (the same week a year earlier)."""
    totals = checkpoint_dataframe(
        totals.select(*COUNTRY_WEEK_KEY, "year", "week_num", "deaths")
    )
    actuals = (
        totals.filter(col("year").between(year - 1, year))
        .groupBy(
            "country", overlay("week_label", lit(f"{year:04d}"), 1).alias("week_label")
        )
        .agg(
            F.max(when(col("year") == year, col("deaths"))).alias("actual"),
            F.max(when(col("year") < year, col("deaths"))).alias("naive"),
        )
    )
    return forecast_year(totals, year).join(actuals, list(COUNTRY_WEEK_KEY), "left")
