"""Predict final totals from first-reported totals using historical revisions.

First reports undercount by a fraction that depends on the reporting office, the provisional flag and the
reporting delay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    median,
    when,
)

from weekwave.operators.revisions import get_first_and_latest_totals
from weekwave.operators.totals import COUNTRY_WEEK_KEY

# Minimum number of comparable weeks required to use a country-specific ratio.
MIN_EXAMPLES = 3


def nowcast_year(feed: DataFrame, year: int) -> DataFrame:
    """Scale each first-reported total in ``year`` by the median final-to-first ratio of comparable earlier weeks.

    Comparable weeks share the same country, provisional flag and delay band. If there are too few, fall back to
    matching on country and flag, then to a ratio pooled across countries by flag and delay band.
    """
    first = col("first_deaths")
    final = col("final_deaths")
    # Clamp and round ratios to three decimals to bound memory: an exact median keeps one counter per distinct value.
    ratio = F.round(least(greatest(final / first, lit(0.0)), lit(10.0)), 3)
    revisions = (
        get_first_and_latest_totals(feed)
        .repartition("country")
        .withColumns(
            {
                "ratio": when((col("year") < year) & (first > 0), ratio),
                "delay_band": floor(2 * log2(greatest("delay_days", lit(1)))),
            }
        )
    )
    # Small enough to broadcast: two flag values and two bands per doubling of the delay give fewer than 130 rows.
    pooled_ratios = revisions.groupBy("is_provisional", "delay_band").agg(
        median("ratio").alias("pooled_ratio")
    )
    windows = (
        Window.partitionBy("country", "is_provisional", "delay_band"),
        Window.partitionBy("country", "is_provisional"),
    )
    country_ratios = (
        when(count("ratio").over(w) >= MIN_EXAMPLES, median("ratio").over(w))
        for w in windows
    )
    return (
        revisions.withColumn("own_ratio", coalesce(*country_ratios))
        .filter(col("year") == year)
        .join(broadcast(pooled_ratios), ["is_provisional", "delay_band"], "left")
        .select(
            *COUNTRY_WEEK_KEY,
            "first_deaths",
            "final_deaths",
            (first * coalesce("own_ratio", "pooled_ratio", lit(1.0))).alias(
                "predicted"
            ),
        )
    )
