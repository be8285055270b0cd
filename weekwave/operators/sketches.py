"""Compute approximate aggregates. Sketches are mergeable, so memory per task stays bounded even for hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    xxhash64,
    year,
)

from weekwave.functions.panels import DEFAULT_LAYOUT, PanelLayout
from weekwave.operators.filtering import with_columns_no_pushdown, filter_not_null
from weekwave.operators.series import build_chart_points, filter_plottable
from weekwave.operators.totals import CELL_KEY

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers: 8 KB per sketch for a standard error of 0.8%.
REGISTER_BITS = 14


def _aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    exact_aggs: Sequence[Column],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``exact_aggs`` and the named quantiles of ``deaths`` per key, using one sketch for all quantiles."""
    approx_quantiles = percentile_approx(
        "deaths", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(*exact_aggs, approx_quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(quantiles)})
        .drop("quantiles")
    )


def compute_monthly_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of weekly deaths per country and calendar month."""
    return _aggregate_with_quantiles(
        filter_not_null(
            with_columns_no_pushdown(
                observations, month=col("month"), deaths=col("deaths")
            ),
            "month",
            "deaths",
        ),
        ["country", "month"],
        [count("*").alias("n_counts")],
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


def compute_shared_panel_bands(
    observations: DataFrame, layout: PanelLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute the minimum, maximum and quantile bands per date across the series of the shared chart panel."""
    return _aggregate_with_quantiles(
        build_chart_points(observations, layout=layout).filter(
            col("panel") == layout.shared_panel
        ),
        ["date"],
        [
            count("*").alias("n_series"),
            F.min("deaths").alias("min_deaths"),
            F.max("deaths").alias("max_deaths"),
        ],
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )


def compute_reporting_coverage(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct countries and cells per month, per year (null month) and overall (both null).

    Sketches are built once per month, then merged for the yearly and overall estimates.
    """
    # xxhash64 skips nulls, so the flag distinguishes a null sex from any string value.
    cell_hash = xxhash64(*CELL_KEY, col("sex").isNull())
    monthly_sketches = (
        filter_plottable(observations)
        .groupBy(year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("country"), REGISTER_BITS).alias("countries"),
            hll_sketch_agg(cell_hash, REGISTER_BITS).alias("cells"),
        )
    )
    return monthly_sketches.rollup("year", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("countries")).alias("n_countries"),
        hll_sketch_estimate(hll_union_agg("cells")).alias("n_cells"),
    )
