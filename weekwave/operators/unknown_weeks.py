"""Allocate deaths with an unknown week, which statistical offices report as week 99 of the year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, when

from weekwave.functions.weeks import is_iso_week, is_unknown_week, extract_year_text
from weekwave.operators.filtering import filter_not_null
from weekwave.operators.ordering import latest
from weekwave.operators.totals import CELL_KEY, COUNTRY_WEEK_KEY, readable


def allocate_unknown_weeks(feed: DataFrame) -> DataFrame:
    """Return each cell's latest count, its net allocation as ``moved``, and their sum as ``adjusted``.

    A positive week 99 count is allocated proportionally to the weeks with deaths in the same country, sex and year,
    using the largest remainder method: shares are rounded down and the largest remainders get one more, with ties
    going to the earliest week. Yearly totals are preserved. Each window partition has at most 54 rows.
    """
    label = col("week_label")
    is_unknown = is_unknown_week(label)
    cells = latest(
        readable(
            filter_not_null(feed, *COUNTRY_WEEK_KEY).filter(
                is_iso_week(label) | is_unknown
            )
        ),
        CELL_KEY,
        ["deaths"],
    )

    year_window = Window.partitionBy("country", "sex", "year")
    positive_deaths = when(col("deaths") > 0, col("deaths").cast("long"))
    remainder_window = year_window.orderBy(
        (col("pool") * col("weight") % col("total")).desc_nulls_last(), label
    )
    should_round_up = row_number().over(remainder_window) <= col("pool") - F.sum(
        "share"
    ).over(year_window)
    allocated = col("share") + should_round_up.cast("int")
    adjustment = when(is_unknown & (col("total") > 0), -col("pool")).otherwise(
        allocated
    )
    return (
        cells.withColumns(
            {
                "year": extract_year_text(label),
                "weight": when(~is_unknown, positive_deaths),
            }
        )
        .withColumns(
            {
                "pool": F.max(when(is_unknown, positive_deaths)).over(year_window),
                "total": F.sum("weight").over(year_window),
            }
        )
        .withColumn("share", expr("(pool * weight) div total"))
        .select(*CELL_KEY, "deaths", coalesce(adjustment, lit(0)).alias("moved"))
        .withColumn("adjusted", col("deaths") + col("moved"))
    )
