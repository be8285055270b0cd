"""Tests for weekly time series edge cases that random data rarely covers."""

from datetime import date

import numpy as np
import pytest

from tests.support import collect_sorted_rows, totals
from weekwave.operators import timeseries
from weekwave.operators.comparisons import (
    prorate_monthly_totals,
    compute_season_consistency,
)
from weekwave.operators.excess import excess_episodes, compute_weekly_excess


def test_gap_detection_and_filling_handle_53_week_years(spark):
    totals_df = totals(
        spark,
        {"AA": [None] * 51 + [10, None, None, 40] + [40] * 49 + [None, 1]},
        first_year=2020,
    )
    assert collect_sorted_rows(timeseries.find_reporting_gaps(totals_df)) == [
        ("AA", "2020-W53", "2021-W01", 2),
        ("AA", "2021-W52", "2021-W52", 1),
    ]
    assert collect_sorted_rows(
        timeseries.fill_gaps(totals_df)
        .filter("is_filled")
        .select("week_label", "deaths")
    ) == [
        ("2020-W53", 20.0),
        ("2021-W01", 30.0),
        ("2021-W52", 20.5),
    ]


def test_weekly_totals_are_prorated_across_months(spark):
    assert collect_sorted_rows(
        prorate_monthly_totals(totals(spark, {"AA": [70] * 5}, first_year=2020))
    ) == [
        ("AA", date(2019, 12, 1), 20.0, 2, False),
        ("AA", date(2020, 1, 1), 310.0, 31, True),
        ("AA", date(2020, 2, 1), 20.0, 2, False),
    ]


def test_consistency_distinguishes_seasonality_from_noise(spark):
    rng = np.random.default_rng(0)
    seasonal_signal = 1 + 0.2 * np.cos(2 * np.pi * np.arange(417) / 52.18)
    series = {
        "WAVE": rng.poisson(500 * seasonal_signal),
        "NOISE": rng.poisson(3, 417),
        "FLAT": [9] * 417,
        "SHORT": range(80),
    }
    series["NEW"] = [4]
    rows_by_country = {
        row.country: row
        for row in compute_season_consistency(totals(spark, series)).collect()
    }
    actual = {
        country: (row.n_years, row.is_seasonal)
        for country, row in rows_by_country.items()
    }
    assert actual == {
        "WAVE": (8, True),
        "NOISE": (8, False),
        "FLAT": (8, None),
        "SHORT": (1, None),
        "NEW": (0, None),
    }
    assert rows_by_country["WAVE"].concordance > 0.9
    assert rows_by_country["FLAT"].concordance is None


def test_outlier_must_strictly_exceed_threshold(spark):
    series = {
        "AT": [10] * 6 + [15] + [10] * 6,
        "OVER": [10] * 6 + [16] + [10] * 6,
        "SHORT": [10, 10, 99, 10, 10, 10],
    }
    assert collect_sorted_rows(
        timeseries.detect_local_outliers(totals(spark, series))
    ) == [("OVER", "2015-W07", 16, 10.0, 0.0)]


def test_week_53_uses_week_52_baseline(spark):
    values = [100] * 314
    values[52], values[313] = 9999, 130
    excess_df = compute_weekly_excess(totals(spark, {"AA": values})).filter(
        "week_label >= '2020-W52'"
    )
    assert collect_sorted_rows(excess_df) == [
        ("AA", "2020-W52", 100, 5, 100.0, 0.0, 0.0),
        ("AA", "2020-W53", 130, 5, 100.0, 30.0, 30.0),
    ]


def test_excess_episode_spans_year_boundary_but_ends_at_gap_or_threshold(spark):
    baseline = [100] * 207
    series = {
        "WAVE": baseline + [111, 150, 150],
        "LIMIT": baseline + [150, 110, 150, 150],
        "GAP": baseline + [150, 150, None, 150],
    }
    assert collect_sorted_rows(excess_episodes(totals(spark, series))) == [
        ("WAVE", "2018-W51", "2019-W01", 3, 111.0, "2018-W52")
    ]


def test_lead_lag_detects_known_shift(spark):
    signal = [n * n % 101 for n in range(200)]
    series = {
        "EU27_2020": signal[10:150],
        "LATE": signal[7:147],
        "EARLY": signal[12:152],
        "FLAT": [5] * 140,
    }
    actual = collect_sorted_rows(timeseries.compute_lead_lag(totals(spark, series)))
    assert actual == [
        ("EARLY", -2, pytest.approx(1), 138),
        ("LATE", 3, pytest.approx(1), 137),
    ]


def test_level_shift_ties_resolve_to_earliest_change_point(spark):
    int32_max = 2**31 - 1
    series = {
        "STEP": [10] * 70 + [30] * 60,
        "FLAT": [7] * 120,
        "HUMP": [-int32_max] * 61 + [int32_max] * 17 + [-int32_max] * 61,
        "SHORT": [1] * 50 + [9] * 53,
    }
    shifts_df = timeseries.detect_level_shifts(totals(spark, series)).select(
        "country", "n_before", "n_after"
    )
    assert collect_sorted_rows(shifts_df) == [
        ("FLAT", 52, 68),
        ("HUMP", 61, 78),
        ("STEP", 70, 60),
    ]
