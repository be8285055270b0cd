"""Build chart-ready time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from weekwave.functions.cells import empty_as_null
from weekwave.functions.panels import DEFAULT_LAYOUT, PanelLayout
from weekwave.operators.filtering import with_columns_no_pushdown, filter_not_null
from weekwave.operators.ordering import latest
from weekwave.operators.reshape import get_max_counts_by_date


def filter_plottable(observations: DataFrame) -> DataFrame:
    """Keep the observations with a non-null country, date and count."""
    return filter_not_null(
        with_columns_no_pushdown(observations, date=col("date"), deaths=col("deaths")),
        "country",
        "date",
        "deaths",
    )


def with_series(points: DataFrame, layout: PanelLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the chart ``series`` that each row's country maps to."""
    return points.withColumn("series", layout.series_of(col("country")))


def build_chart_points(
    observations: DataFrame,
    order_by: Sequence[str] = (),
    layout: PanelLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """One ``(panel, series, date, deaths, *order)`` row per series and day. Values are never summed.

    The last row by the ``order`` columns wins. Without any, the largest count does, which is the total
    when the rows of a day are its parts and their total.
    """
    points = with_series(filter_plottable(observations), layout)
    if order_by:
        deduplicated = latest(
            points, ["series", "date"], ["deaths", *order_by], order_by
        )
    else:
        deduplicated = points.groupBy("series", "date").agg(
            F.max("deaths").alias("deaths")
        )
    return deduplicated.select(layout.panel_of(col("series")).alias("panel"), "*")


def build_wide_chart_points(
    wide_df: DataFrame, layout: PanelLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build chart points from a wide table, partitioned by series. Shuffles whole series, never individual points."""
    max_counts = get_max_counts_by_date(
        wide_df, layout.series_of(empty_as_null(col("country").cast("string")))
    )
    points = max_counts.withColumnRenamed("key", "series")
    return points.select(layout.panel_of(col("series")).alias("panel"), "*")


def collect_series(points: DataFrame) -> DataFrame:
    """Return one row per series with its points sorted by date.

    ``points`` comes from ``build_chart_points``, so array length is bounded by the number of dates, not input rows.
    """
    return points.groupBy("panel", "series").agg(
        count("*").cast("int").alias("n_points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        sort_array(collect_list(struct("date", "deaths"))).alias("points"),
    )
