"""Test models that have a well-defined solution against NumPy or pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_rows, table, totals, totals_frame
from weekwave.models.bootstrap import bootstrap_index
from weekwave.models.harmonic import fit_harmonic_regression
from weekwave.operators.totals import with_calendar
from weekwave.queries import models


def test_median_polish(spark, any_dir):
    expected = (
        totals_frame(any_dir)
        .groupby(["country", "year", "month"])
        .deaths.mean()
        .to_frame("avg_deaths")
    )
    expected = expected.assign(
        year_level=0.0, month_effect=0.0, residual=expected.avg_deaths
    )
    for margin, effect in [("year", "year_level"), ("month", "month_effect")] * 10:
        median = expected.groupby(["country", margin]).residual.transform("median")
        expected[effect] += median
        expected["residual"] -= median

    result = models.year_month_median_polish(spark, any_dir).toArrow().to_pandas()
    result = result.set_index(["country", "year", "month"]).sort_index()
    pd.testing.assert_frame_equal(result, expected, rtol=1e-9, atol=1e-6)


def test_harmonic_fit(spark, any_dir):
    expected = {}
    for country, weekly_df in totals_frame(any_dir).groupby("country"):
        if len(weekly_df) >= 104:
            t = (
                pd.to_datetime(weekly_df.date) - pd.Timestamp("2015-01-01")
            ).dt.days.to_numpy() / 365.25
            design_matrix = np.column_stack(
                [np.ones_like(t), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            )
            coefficients = np.linalg.lstsq(
                design_matrix, weekly_df.deaths.to_numpy(float)
            )[0]
            rmse = np.sqrt(
                np.mean((weekly_df.deaths - design_matrix @ coefficients) ** 2)
            )
            expected[country] = [
                len(weekly_df),
                *coefficients,
                np.hypot(*coefficients[2:]),
                rmse,
            ]

    result = {
        country: values
        for country, *values in models.harmonic_baseline_fit(spark, any_dir).collect()
    }
    assert result.keys() == expected.keys()
    for country, values in result.items():
        assert values == pytest.approx(expected[country], rel=1e-9, abs=1e-7)


def test_harmonic_fit_skips_rank_deficient_series(spark):
    # Within a century, four years are exactly 4 * 365.25 days, so these weeks all have the same phase.
    same_phase_rows = [("AA", f"{year}-W10", year) for year in range(1904, 2100, 4)]
    weekly_df = with_calendar(
        table(spark, "country string, week_label string, deaths int", same_phase_rows)
    )
    assert fit_harmonic_regression(weekly_df, min_weeks=10).isEmpty()


def resampled_indexes(weekly_df, year_weights):
    monthly_stats = weekly_df.pivot_table(
        "deaths", "year", "month", ["sum", "count"], fill_value=0
    )
    sums, counts = (
        monthly_stats[stat].reindex(columns=range(1, 13), fill_value=0).to_numpy()
        for stat in ("sum", "count")
    )
    monthly_means = np.ma.divide(year_weights @ sums, year_weights @ counts)
    seasonal_means = np.roll(monthly_means, 1, axis=1).reshape(-1, 4, 3).mean(axis=2)
    return np.asarray(seasonal_means.max(axis=1) - seasonal_means.min(axis=1))


def test_bootstrap_interval(spark, any_dir):
    rng = np.random.default_rng(1)
    totals_by_country = {
        code: df
        for code, df in totals_frame(any_dir).groupby("country")
        if df.year.nunique() >= 5
    }
    result = models.seasonality_index_bootstrap(spark, any_dir).collect()
    assert sorted(row.country for row in result) == sorted(totals_by_country)
    for row in result:
        weekly_df = totals_by_country[row.country]
        n_years = weekly_df.year.nunique()
        indexes = resampled_indexes(
            weekly_df, rng.multinomial(n_years, np.full(n_years, 1 / n_years), 20_000)
        )
        bounds = np.quantile(indexes, [0.02, 0.08, 0.92, 0.98])
        assert row.n_years == n_years
        assert row.seasonality_index == pytest.approx(
            resampled_indexes(weekly_df, np.ones((1, n_years)))[0], abs=1e-6
        )
        assert bounds[0] - 1e-6 <= row.index_low <= bounds[1] + 1e-6
        assert bounds[2] - 1e-6 <= row.index_high <= bounds[3] + 1e-6


def test_bootstrap_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    weekly_df = totals(
        spark,
        {
            "AA": rng.poisson(100, 320),
            "BB": rng.poisson(9, 400),
            "SHORT": rng.poisson(9, 200),
        },
    )
    baseline = collect_sorted_rows(bootstrap_index(weekly_df))
    assert [row[0] for row in baseline] == ["AA", "BB"]
    assert collect_sorted_rows(bootstrap_index(weekly_df.repartition(5))) == baseline
