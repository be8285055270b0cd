"""A linear trend plus one annual harmonic, fitted by least squares from aggregated moments."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    hypot,
    least,
    lit,
    sin,
    sqrt,
)

# Maps each coefficient name to its regressor column.
_TERMS = {"trend": "t", "sin_coef": "sine", "cos_coef": "cosine"}


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _covariance_name(x: str, y: str) -> str:
    return "_by_".join(sorted((x, y)))


def _covariances(columns: Sequence[str]) -> list[list[Column]]:
    """Return the matrix of covariances between the regressors (rows) and ``columns``."""
    return [[col(_covariance_name(x, y)) for y in columns] for x in _TERMS.values()]


def fit_harmonic_regression(
    totals: DataFrame, origin: str = "2015-01-01", min_weeks: int = 104
) -> DataFrame:
    """Fit ``intercept + trend*t + sin_coef*sin(2*pi*t) + cos_coef*cos(2*pi*t)``, with t in years since ``origin``.

    The centred 3x3 normal equations are solved by Cramer's rule. Residuals are computed in a separate pass,
    because deriving the RMSE from the moments loses precision when the fit is nearly perfect.
    Countries with too few weeks or no unique solution are excluded.
    """
    t = datediff("date", lit(origin).cast("date")) / 365.25
    observations = totals.select("country", "deaths", t.alias("t")).withColumns(
        {"sine": sin(col("t") * math.tau), "cosine": cos(col("t") * math.tau)}
    )
    regressors = list(_TERMS.values())
    variables = [*regressors, "deaths"]
    moments = observations.groupBy("country").agg(
        count("*").cast("int").alias("n_weeks"),
        *(avg(x).alias(f"mean_{x}") for x in variables),
        *(
            covar_pop(x, y).alias(_covariance_name(x, y))
            for x, y in combinations_with_replacement(variables, 2)
        ),
    )

    determinant = col("determinant")
    variances = [col(_covariance_name(x, x)) for x in regressors]
    has_unique_solution = (least(*variances) > 1e-20) & (
        determinant > math.prod(variances, start=1e-12)
    )
    coefficients = {
        name: _determinant(
            _covariances(["deaths" if x == regressor else x for x in regressors])
        )
        / determinant
        for name, regressor in _TERMS.items()
    }
    intercept = col("mean_deaths") - sum(
        col(name) * col(f"mean_{x}") for name, x in _TERMS.items()
    )
    fits = (
        moments.withColumn("determinant", _determinant(_covariances(regressors)))
        .filter((col("n_weeks") >= min_weeks) & has_unique_solution)
        .withColumns(coefficients)
        .select("country", "n_weeks", intercept.alias("intercept"), *_TERMS)
        .withColumn("amplitude", hypot("sin_coef", "cos_coef"))
    )

    residual = (
        col("deaths")
        - col("intercept")
        - sum(col(name) * col(x) for name, x in _TERMS.items())
    )
    return (
        observations.join(fits, "country")
        .groupBy(*fits.columns)
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )
