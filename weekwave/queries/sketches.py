"""Approximate quantiles and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.operators.reshape import parse_cells, parse_wide
from weekwave.operators.sketches import (
    compute_monthly_quantiles,
    compute_reporting_coverage,
    compute_shared_panel_bands,
)
from weekwave.sources.tables import load_feed, load_wide


def monthly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and spread of weekly deaths per country and month, as a robust complement to the mean."""
    return compute_monthly_quantiles(parse_cells(load_feed(spark, data_dir)))


def shared_panel_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bands across the shared panel's series, which are too numerous to plot individually."""
    return compute_shared_panel_bands(
        parse_wide(load_wide(spark, data_dir), columnar=True)
    )


def reporting_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct country and cell counts per month, per year and for the whole feed."""
    return compute_reporting_coverage(parse_cells(load_feed(spark, data_dir)))
