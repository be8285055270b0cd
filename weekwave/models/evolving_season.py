"""Robust seasonal-trend decomposition in which the seasonal pattern may drift from year to year.

Follows STL (Cleveland et al., 1990): alternately smooth the seasonal and trend components, then reweight by the
remainder and repeat. The smoothers are weighted convolutions over the ISO week grid, so missing weeks and
53-week years need no special handling.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekwave.functions.weeks import WEEKS_PER_YEAR, iso_label
from weekwave.models.per_series import Columns, fit_per_country
from weekwave.operators.partitioning import repartition_by_keys

# Each additional year that fully covers a time of year multiplies its seasonal uncertainty by this factor.
_UNCERTAINTY_PER_YEAR = 0.1

# A week's seasonal estimate uses observations less than this many weeks from the same time of year.
_PHASE_BANDWIDTH = 4
_HALF_YEAR_WEEKS = 26

# Takes values and their weights on the week grid and returns smoothed values.
Smoother = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _tricube(distance: np.ndarray) -> np.ndarray:
    return np.clip(1 - np.abs(distance) ** 3, 0, None) ** 3


def _window_sums(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the centred rolling sum of ``values`` for each week, weighted by ``kernel``."""
    radius = len(kernel) // 2
    return np.convolve(values, kernel[::-1])[radius : radius + len(values)]


def _loess(
    values: np.ndarray,
    weights: np.ndarray,
    offset: np.ndarray,
    kernel: np.ndarray,
    damping: float,
) -> np.ndarray:
    """Evaluate a weighted local linear regression on ``offset`` at each week, returning zero for empty windows.

    ``damping`` regularises the slope towards zero, which keeps the fit stable with only one or two points.
    """
    s0, s1, s2 = (_window_sums(weights, kernel * offset**power) for power in range(3))
    t0, t1 = (
        _window_sums(weights * values, kernel * offset**power) for power in range(2)
    )
    s2 = s2 + damping * s0
    return (s2 * t0 - s1 * t1) / np.maximum(s0 * s2 - s1 * s1, 1e-300)


def _make_trend_smoother(weeks: int) -> Smoother:
    offset = np.arange(-weeks, weeks + 1) / (weeks + 1)
    return partial(_loess, offset=offset, kernel=_tricube(offset), damping=1e-4)


def _seasonal_kernel(years: int) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled year offsets and a kernel with one peak per year, weighting weeks by phase and year distance."""
    radius = int(years * WEEKS_PER_YEAR) + _PHASE_BANDWIDTH
    lag = np.arange(-radius, radius + 1)
    years_apart = np.rint(lag / WEEKS_PER_YEAR)
    offset = years_apart / (years + 1)
    phase = (lag - years_apart * WEEKS_PER_YEAR) / _PHASE_BANDWIDTH
    return offset, _tricube(offset) * _tricube(phase)


def _make_season_smoother(years: int) -> Smoother:
    offset, kernel = _seasonal_kernel(years)
    return partial(_loess, offset=offset, kernel=kernel, damping=0.05)


def _season_support(reported_mask: np.ndarray, years: int) -> np.ndarray:
    """Return a score from 0 to 1 for how well other years cover each week's time of year."""
    offset, kernel = _seasonal_kernel(years)
    effective_years = (
        _window_sums(reported_mask, kernel * (offset != 0)) / kernel[offset == 0].sum()
    )
    return 1 - _UNCERTAINTY_PER_YEAR**effective_years


def _robustness_weights(remainder: np.ndarray) -> np.ndarray:
    """Compute bisquare weights, kept strictly positive so that a window containing only outliers can be fitted."""
    scaled = (remainder / (6 * max(np.median(np.abs(remainder)), 0.5))) ** 2
    return np.maximum(np.clip(1 - scaled, 0, None) ** 2, 1e-4 / (1 + scaled))


def _decompose(
    series: Columns, trend_weeks: int, season_years: int, passes: int
) -> Columns:
    # Pad the grid by half a year on each side so the seasonal component's yearly mean is defined at both ends.
    positions = series["week_index"] - series["week_index"].min() + _HALF_YEAR_WEEKS
    level = np.median(series["deaths"])
    values, weights, seasonal, reported_mask = np.zeros(
        (4, positions.max() + 1 + _HALF_YEAR_WEEKS)
    )
    values[positions], reported_mask[positions] = series["deaths"] - level, 1
    support = _season_support(reported_mask, season_years)
    weights[positions] = _robustness_weights(values[positions])
    smooth_trend = _make_trend_smoother(trend_weeks)
    smooth_season = _make_season_smoother(season_years)
    year_kernel = np.clip(
        (WEEKS_PER_YEAR + 1) / 2
        - np.abs(np.arange(-_HALF_YEAR_WEEKS, _HALF_YEAR_WEEKS + 1)),
        0,
        1,
    )

    trend = smooth_trend(values, weights)
    for _ in range(passes):
        cycle = smooth_season(values - trend, weights)
        seasonal = support * (
            cycle - _window_sums(cycle, year_kernel) / year_kernel.sum()
        )
        trend = smooth_trend(values - seasonal, weights)
        weights[positions] = _robustness_weights((values - trend - seasonal)[positions])
    fitted = {
        "trend": trend + level,
        "seasonal": seasonal,
        "weight": weights,
        "season_support": support,
    }
    return {
        **series,
        **{name: grid_values[positions] for name, grid_values in fitted.items()},
    }


def evolving_decomposition(
    totals: DataFrame, trend_weeks: int = 65, season_years: int = 4, passes: int = 8
) -> DataFrame:
    """Decompose each total into ``trend + seasonal + remainder``; ``weight`` is near 0 for downweighted outliers.

    Seasonality is only identifiable across multiple years, so it is scaled by ``season_support``: 0 where no other
    year covers that time of year, about 0.9 with one other year, and nearly 1 with more.

    ``trend_weeks`` and ``season_years`` set the window radius of the two smoothers. Fewer years let the
    seasonal pattern change faster.
    """
    components = fit_per_country(
        repartition_by_keys(
            totals.select("country", "week_index", "deaths"), "country"
        ),
        partial(
            _decompose,
            trend_weeks=trend_weeks,
            season_years=season_years,
            passes=passes,
        ),
        "week_index int, deaths int, trend double, seasonal double, weight double, season_support double",
    )
    remainder = (col("deaths") - col("trend") - col("seasonal")).alias("remainder")
    week_label = iso_label(col("week_index")).alias("week_label")
    return components.select(
        "country",
        week_label,
        "deaths",
        "trend",
        "seasonal",
        remainder,
        "weight",
        "season_support",
    )
