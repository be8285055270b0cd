"""Bootstrap confidence intervals for the seasonality index, computed by resampling each country's years."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size

from weekwave.functions.seasons import SEASONS
from weekwave.models.per_series import Columns, fit_per_country
from weekwave.operators.partitioning import repartition_by_keys


def _seasonality_indexes(
    year_weights: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the seasonality index for each row of ``year_weights`` from year-by-month sums and week counts."""
    in_season = np.array(
        [[month in months for months in SEASONS.values()] for month in range(1, 13)],
        dtype=float,
    )
    n_weeks = year_weights @ counts
    monthly_means = year_weights @ sums / np.maximum(n_weeks, 1)
    n_months = (n_weeks > 0) @ in_season
    seasonal_means = (
        monthly_means @ in_season / np.where(n_months > 0, n_months, np.nan)
    ).T.copy()
    return np.fmax.reduce(seasonal_means) - np.fmin.reduce(seasonal_means)


def _bootstrap_country(
    months: Columns, resamples: int, confidence: float, seed: int
) -> Columns:
    years, year_indices = np.unique(months["year"], return_inverse=True)
    n_years = len(years)
    sums, counts = np.zeros((2, n_years, 12))
    sums[year_indices, months["month"] - 1] = months["deaths"]
    counts[year_indices, months["month"] - 1] = months["n_weeks"]

    draws = np.random.default_rng(seed).integers(n_years, size=(resamples, n_years))
    flat_indices = (draws + n_years * np.arange(resamples)[:, None]).ravel()
    year_weights = (
        np.bincount(flat_indices, minlength=flat_indices.size)
        .reshape(resamples, n_years)
        .astype(float)
    )
    tail = (1 - confidence) / 2
    low, high = np.quantile(
        _seasonality_indexes(year_weights, sums, counts),
        [tail, 1 - tail],
        method="inverted_cdf",
    )
    observed = _seasonality_indexes(np.ones((1, n_years)), sums, counts)
    return {
        "n_years": [n_years],
        "seasonality_index": observed,
        "index_low": [low],
        "index_high": [high],
    }


def bootstrap_index(
    totals: DataFrame,
    resamples: int = 2000,
    confidence: float = 0.9,
    min_years: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each country's seasonality index with a percentile interval, deterministic for a given ``seed``.

    Whole years are resampled to preserve the dependence between weeks of the same winter. Each resample only
    reweights the country's monthly sums, so no rows are duplicated.
    """
    monthly_totals = (
        repartition_by_keys(totals, "country")
        .groupBy("country", "year", "month")
        .agg(F.sum("deaths").alias("deaths"), count("*").alias("n_weeks"))
        .withColumn(
            "n_years", size(collect_set("year").over(Window.partitionBy("country")))
        )
        .filter(col("n_years") >= min_years)
        .drop("n_years")
    )
    return fit_per_country(
        monthly_totals,
        partial(
            _bootstrap_country, resamples=resamples, confidence=confidence, seed=seed
        ),
        "n_years int, seasonality_index double, index_low double, index_high double",
    )
