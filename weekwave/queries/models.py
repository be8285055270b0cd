"""Statistical model queries: robust profiles, baselines, clustering, forecasts and alarms."""

from pyspark.sql import DataFrame, SparkSession

from weekwave.models.bootstrap import bootstrap_index
from weekwave.models.evolving_season import evolving_decomposition
from weekwave.models.forecast import backtest_forecast
from weekwave.models.harmonic import fit_harmonic_regression
from weekwave.models.median_polish import median_polish
from weekwave.models.neighbours import find_nearest_shapes
from weekwave.models.nowcast import nowcast_year
from weekwave.models.shapes import cluster_profiles, compute_monthly_profiles
from weekwave.models.surveillance import estimate_expected_deaths
from weekwave.operators.totals import get_latest_weekly_totals
from weekwave.sources.tables import load_feed

# The last full year of the data, which the predictive queries hold out by default.
HELD_OUT_YEAR = 2024


def year_month_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year levels and month effects by median polish, which is robust to epidemic years and outliers."""
    return median_polish(get_latest_weekly_totals(load_feed(spark, data_dir)))


def evolving_season_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each weekly series into a smooth trend, a time-varying seasonal component and a remainder."""
    return evolving_decomposition(get_latest_weekly_totals(load_feed(spark, data_dir)))


def harmonic_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's trend and annual cycle to measure seasonality without fixed season boundaries."""
    return fit_harmonic_regression(get_latest_weekly_totals(load_feed(spark, data_dir)))


def seasonality_index_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's seasonality index with a 90% bootstrap confidence interval, resampling by year."""
    return bootstrap_index(get_latest_weekly_totals(load_feed(spark, data_dir)))


def similar_profiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by monthly profile, regardless of country size."""
    return find_nearest_shapes(
        compute_monthly_profiles(get_latest_weekly_totals(load_feed(spark, data_dir)))
    )


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into four clusters by the shape of their monthly profile."""
    return cluster_profiles(
        compute_monthly_profiles(get_latest_weekly_totals(load_feed(spark, data_dir)))
    )


def weekly_deaths_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast ``year`` from the preceding years and compare with the actuals and a naive baseline."""
    return backtest_forecast(get_latest_weekly_totals(load_feed(spark, data_dir)), year)


def provisional_count_nowcast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Nowcast the final value of each first-reported count in ``year`` and compare with the actual final value."""
    return nowcast_year(load_feed(spark, data_dir), year)


def expected_deaths_alarm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected value and alarm thresholds of each weekly total from the country's earlier years."""
    return estimate_expected_deaths(
        get_latest_weekly_totals(load_feed(spark, data_dir))
    )
