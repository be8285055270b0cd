"""Expected deaths and alarm limits from a quasi-Poisson model of the preceding years.

Implements the method of Farrington et al. (1996) as revised by Noufaily et al. (2013), with harmonic seasonality:
a log-linear model is refitted with past outbreaks downweighted, and limits are computed on the 2/3-power scale, where
counts are nearly symmetric. Each week is scored by a model trained on earlier weeks only. Priors on the trend,
seasonality and dispersion regularise short histories, so limits start wide and narrow as data accumulates.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, greatest, lit, sqrt, try_divide, when

from weekwave.functions.weeks import WEEKS_PER_YEAR, iso_label
from weekwave.models.per_series import Columns, fit_per_country
from weekwave.operators.partitioning import repartition_by_keys

HARMONICS = 2

# Weeks whose absolute standardised Anscombe residual exceeds this threshold are downweighted.
OUTBREAK_RESIDUAL_THRESHOLD = 2.58

# Log-scale prior standard deviations of the level, the yearly growth rate and the first harmonic.
LEVEL_SPREAD = 10.0
GROWTH_SPREAD = 0.02
SEASON_SPREAD = 0.2

# Overdispersion prior: weekly variation beyond Poisson noise as a fraction of the level, and its weight in weeks.
PRIOR_VARIATION, PRIOR_WEEKS = 0.05, 4

_MAX_ITERATIONS = 50


def _build_design_matrix(week_index: np.ndarray) -> np.ndarray:
    years = (week_index - week_index.min()) / WEEKS_PER_YEAR
    angles = 2 * np.pi * np.outer(years, np.arange(1, HARMONICS + 1))
    return np.column_stack([np.ones_like(years), years, np.sin(angles), np.cos(angles)])


def _fit_irls(
    design: np.ndarray, deaths: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Fit by iteratively reweighted least squares and return ``(coefficients, covariance, dispersion, converged)``."""
    level = np.median(deaths) + 0.5
    prior_mean = coefficients = np.log(level) * np.eye(design.shape[1])[0]
    harmonic_stddevs = np.tile(SEASON_SPREAD / np.arange(1, HARMONICS + 1), 2)
    prior_precision = np.diag(
        np.array([LEVEL_SPREAD, GROWTH_SPREAD, *harmonic_stddevs]) ** -2
    )
    prior_sum_squares = PRIOR_WEEKS * (1 + PRIOR_VARIATION**2 * level)
    transformed_deaths = np.cbrt(deaths) ** 2
    for _ in range(max_iterations):
        mean = np.exp(design @ coefficients)
        residual = np.abs(
            1.5 * (transformed_deaths - np.cbrt(mean) ** 2) / np.sqrt(np.cbrt(mean))
        )
        std_residual = residual / max(
            1.4826 * np.sort(residual)[len(residual) // 2], 1.0
        )
        weights = np.where(
            std_residual > OUTBREAK_RESIDUAL_THRESHOLD,
            np.maximum(std_residual, 1) ** -2,
            1.0,
        )
        residual_dof = max(weights.sum() - len(coefficients), 0)
        dispersion = max(
            (weights @ residual**2 + prior_sum_squares) / (residual_dof + PRIOR_WEEKS),
            1.0,
        )
        information = (
            design.T * (weights * mean)
        ) @ design / dispersion + prior_precision
        score = design.T @ (
            weights * (deaths - mean)
        ) / dispersion - prior_precision @ (coefficients - prior_mean)
        step = np.linalg.solve(information, score)
        max_delta = np.abs(design @ step).max()
        coefficients = coefficients + step / max(max_delta, 1.0)
        if converged := max_delta < 1e-3:
            break
    return coefficients, np.linalg.inv(information), dispersion, converged


def _get_refit_indices(year: np.ndarray) -> list[int]:
    """Return the row indices at which to refit: at each new year, and whenever the history has grown by 50%."""
    growth_indices = (1.5 ** np.arange(math.log(len(year), 1.5))).astype(int)
    return sorted(
        {
            *growth_indices.tolist(),
            *(np.flatnonzero(np.diff(year)) + 1).tolist(),
            len(year),
        }
    )


def _predict_series(
    series: Columns, history_years: int, max_iterations: int
) -> Columns:
    order = np.argsort(series["week_index"])
    sorted_series = {name: column[order] for name, column in series.items()}
    deaths = sorted_series["deaths"].astype(float)
    design = _build_design_matrix(sorted_series["week_index"])
    expected, variance, dispersion = np.full((3, len(deaths)), np.nan)
    n_history = np.zeros(len(deaths), int)
    converged = np.full(len(deaths), None)
    for start, stop in pairwise(_get_refit_indices(sorted_series["year"])):
        train_indices = np.flatnonzero(deaths[:start] >= 0)[
            -round(history_years * WEEKS_PER_YEAR) :
        ]
        if len(train_indices):
            horizon = slice(start, stop)
            fit_result = _fit_irls(
                design[train_indices], deaths[train_indices], max_iterations
            )
            coefficients, covariance, dispersion[horizon], converged[horizon] = (
                fit_result
            )
            expected[horizon] = mean = np.exp(design[horizon] @ coefficients)
            log_mean_variance = np.sum(
                design[horizon] @ covariance * design[horizon], axis=1
            )
            variance[horizon] = dispersion[horizon] * mean + mean**2 * log_mean_variance
            n_history[horizon] = len(train_indices)
    predictions = {"expected": expected, "variance": variance, "dispersion": dispersion}
    return {
        **sorted_series,
        **predictions,
        "n_history": n_history,
        "converged": converged,
    }


def estimate_expected_deaths(
    totals_df: DataFrame,
    history_years: int = 5,
    z_threshold: float = 2.58,
    max_iterations: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Return each weekly total with its ``expected`` value, limits at ``z_threshold`` standard errors and ``is_alarm``.

    The limits reflect each country's level, seasonality and dispersion. They are fitted on its last ``n_history``
    earlier non-negative totals, capped at ``history_years`` years of data. A country's first total has no history, so
    its model columns are null. ``converged`` is false if the fit did not converge within ``max_iterations``.
    """
    fitted_df = fit_per_country(
        repartition_by_keys(
            totals_df.select("country", "week_index", "year", "deaths"), "country"
        ),
        partial(
            _predict_series, history_years=history_years, max_iterations=max_iterations
        ),
        "week_index int, deaths int, expected double, variance double, dispersion double, n_history int, "
        "converged boolean",
    )
    transformed_mean = F.pow("expected", 2 / 3)
    std_error = 2 / 3 * sqrt("variance") / cbrt("expected")
    lower = transformed_mean - z_threshold * std_error
    upper = transformed_mean + z_threshold * std_error
    return fitted_df.select(
        "country",
        iso_label(col("week_index")).alias("week_label"),
        "deaths",
        "expected",
        when(lower < 0, 0.0).otherwise(F.pow(lower, 1.5)).alias("lower_limit"),
        F.pow(upper, 1.5).alias("upper_limit"),
        "dispersion",
        "n_history",
        "converged",
        try_divide(
            F.pow(greatest("deaths", lit(0)), 2 / 3) - transformed_mean, std_error
        ).alias("z_score"),
    ).withColumn("is_alarm", col("deaths") > col("upper_limit"))
