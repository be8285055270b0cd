"""Derive one total per country and ISO week, the input to most analyses.

The feed may have any number of rows per week. The totals have at most 53 rows per country and year, so per-country
windows, arrays and models are bounded by the number of weeks, however skewed the feed is.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month

from weekwave.functions.cells import count_of
from weekwave.functions.weeks import (
    is_iso_week,
    iso_week_index,
    week_start,
    parse_year_and_week,
)
from weekwave.operators.filtering import with_columns_no_pushdown, filter_not_null
from weekwave.operators.ordering import latest

COUNTRY_WEEK_KEY = ("country", "week_label")
CELL_KEY = ("country", "sex", "week_label")


def readable(cells: DataFrame) -> DataFrame:
    """Parse ``deaths`` as a count and drop the rows where it cannot be parsed."""
    return filter_not_null(
        with_columns_no_pushdown(cells, deaths=count_of(col("deaths"))), "deaths"
    )


def filter_total_rows(feed: DataFrame) -> DataFrame:
    """Keep the publications for both sexes combined that have a country and a valid ISO week."""
    return filter_not_null(feed, *COUNTRY_WEEK_KEY).filter(
        (col("sex") == "T") & is_iso_week(col("week_label"))
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``week_num``, the default ``date`` and ``month``, and ``week_index`` from the ISO week label."""
    year, week = parse_year_and_week(col("week_label"))
    year_week_df = df.withColumns({"year": year, "week_num": week})
    year, week = col("year"), col("week_num")
    date = week_start(year, week)
    return year_week_df.withColumns(
        {"date": date, "month": month(date), "week_index": iso_week_index(year, week)}
    )


def get_latest_weekly_totals(feed: DataFrame) -> DataFrame:
    """Return the latest parseable total for each country and ISO week, with its calendar columns."""
    return with_calendar(
        latest(readable(filter_total_rows(feed)), COUNTRY_WEEK_KEY, ["deaths"])
    )
