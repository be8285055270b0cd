"""Tests for queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    make_arrow_table,
    cell,
    iso_week_labels,
    collect_sorted_rows,
)
from weekwave.queries import (
    comparisons,
    excess,
    hierarchy,
    quality,
    releases,
    seasonality,
    series,
    timeseries,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables; ``weeks`` names the week columns of ``weekly_wide``."""

    def run_query(query, weeks="", **tables):
        wide_schema = ", ".join(
            f"{name} string" for name in ["geo_time_period", "sex", *weeks.split()]
        )
        for name, records in tables.items():
            schema = wide_schema if name == "weekly_wide" else name
            pq.write_table(
                make_arrow_table(schema, records), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def make_published_cells(*cell_args):
    """Build feed rows with increasing publication times from tuples of ``cell`` arguments."""
    return [cell(cell_id, *args) for cell_id, args in enumerate(cell_args)]


def make_release_tables(*files):
    """Build rows for both release tables from ``(provider, day, *lines)`` tuples; file IDs start at 1."""
    indexed_files = list(enumerate(files, 1))
    return {
        "extract_files": [
            (file_id, provider, "f.csv", START + timedelta(days=day))
            for file_id, (provider, day, *_) in indexed_files
        ],
        "extract_lines": [
            (file_id, line_no, text)
            for file_id, file in indexed_files
            for line_no, text in enumerate(file[2:], 1)
        ],
    }


def test_series_keeps_latest_point_per_date(answer):
    cells = make_published_cells(
        ("9", "EU27_2020", "2021-W02"),
        ("5", "eu", "2021-W01"),
        ("3", "EU", "2021-W02", "F"),
        (":", "EU", "2021-W01"),
        ("4", " pl", "2021W13"),
        ("1", None),
    )
    jan_1 = date(2021, 1, 1)
    jan_8 = date(2021, 1, 8)
    jan_15 = date(2021, 1, 15)
    assert answer(series.series_collect, weekly_cells=cells) == [
        ("EU", "EU", 2, jan_1, jan_8, [(jan_1, 5), (jan_8, 3)]),
        ("reszta", " pl", 1, jan_15, jan_15, [(jan_15, 4)]),
    ]


def test_per_capita_rate_falls_back_to_last_positive_population(answer):
    cells = make_published_cells(
        ("999", "AA", "2018-W01"),
        ("40", "AA", "2021-W01"),
        ("20", "AA", "2022-W30"),
        ("7", "BB"),
    )
    populations = [
        ("AA", 2019, 100_000),
        ("AA", 2019, 200_000),
        ("AA", 2021, 0),
        ("AA", 2022, 400_000),
        ("BB", 2022, 5),
    ]
    assert answer(
        comparisons.seasonality_per_capita, weekly_cells=cells, populations=populations
    ) == [("AA", "Winter", 20.0, "Summer", 5.0, 15.0, 4.0)]


def test_as_of_cutoff_is_exclusive(answer):
    cutoff = datetime(2024, 1, 1)
    timestamps = [datetime(2023, 2, 1), cutoff - timedelta(microseconds=1), cutoff]
    cells = make_published_cells(
        ("10", "AA", "2023-W01"), ("30", "AA", "2023-W30"), ("2000", "AA", "2023-W01")
    )
    assert answer(
        comparisons.seasonality_as_of,
        weekly_cells=[
            (*row[:-1], published_at) for row, published_at in zip(cells, timestamps)
        ],
    ) == [
        (date(2024, 1, 1), "AA", 2, "Summer", 30.0, "Winter", 10.0, 20.0, False),
        (date(2025, 1, 1), "AA", 2, "Winter", 2000.0, "Summer", 30.0, 1970.0, True),
    ]


def test_peak_season_is_not_compared_across_missing_year(answer):
    weeks = "w2018_01 w2018_30 w2019_01 w2019_30 w2020_01 w2021_30 w2022_30"
    wide_rows = [("AA", "T", "9", "5", "1", "4", "", "6", "7")]
    assert answer(seasonality.seasonality_by_year, weeks, weekly_wide=wide_rows) == [
        ("AA", 2018, "Winter", 9.0, "Summer", 5.0, 4.0, False, None),
        ("AA", 2019, "Summer", 4.0, "Winter", 1.0, 3.0, False, True),
        ("AA", 2021, "Summer", 6.0, "Summer", 6.0, 0.0, False, None),
        ("AA", 2022, "Summer", 7.0, "Summer", 7.0, 0.0, False, False),
    ]


def test_seasonality_groups_by_sex_without_deriving_total(answer):
    wide_rows = [
        ("AA", "F", "10", "2"),
        ("AA", "F", "20", ":"),
        ("AA", "M", "1", "1600"),
        ("AA", "", ":", None),
    ]
    assert answer(
        seasonality.seasonality_by_sex, "w2021_01 w2021_30", weekly_wide=wide_rows
    ) == [
        ("AA", None, None, None, None, None, None, None),
        ("AA", "F", "Winter", 15.0, "Summer", 2.0, 13.0, False),
        ("AA", "M", "Summer", 1600.0, "Winter", 1.0, 1599.0, True),
    ]


def test_each_release_is_summarised_using_its_own_header(answer):
    tables = make_release_tables(
        ("north", 1, "geo\\TIME_PERIOD,2021-W01,2021-W30", "AA,8,2,99", 'AA,"4"'),
        ("north", 2, "2021-W30,country,2021-W01", "9,AA,1"),
        ("north", 3, "geo,2021-W01", "AA,5"),
    )
    assert answer(releases.seasonality_per_extract, **tables) == [
        (1, "AA", "Winter", 6.0, "Summer", 2.0, 4.0, False),
        (2, "AA", "Summer", 9.0, "Winter", 1.0, 8.0, False),
    ]


def test_iso_calendar_assigns_first_week_of_2020_to_december(answer):
    weekly_counts = [
        ("10", "2020-W01"),
        (":", "2020-W01"),
        ("30", "2020-W02"),
        ("9", "2021-W53"),
    ]
    cells = make_published_cells(
        *((deaths, "AA", week) for deaths, week in weekly_counts)
    )
    assert answer(comparisons.monthly_avg_iso_weeks, weekly_cells=cells) == [
        ("AA", 1, 20.0, 30.0, 2),
        ("AA", 12, None, 10.0, 0),
    ]


def test_week_of_year_profile_aggregates_across_years(answer):
    week_5_counts = [
        (deaths, "AA", f"{year}-W05")
        for year, deaths in enumerate(["1", "9", "9", "9"], 2018)
    ]
    assert answer(
        comparisons.week_of_year_profile,
        weekly_cells=make_published_cells(*week_5_counts, ("4", "AA", "2020-W53")),
    ) == [
        ("AA", 5, 4, 7.0, 9.0, 1, 9, pytest.approx(4.0), 2019),
        ("AA", 53, 1, 4.0, 4.0, 4, 4, None, 2020),
    ]


def test_winter_period_spans_year_boundary(answer):
    deaths_by_week = {
        "2020-W30": "10",
        "2020-W50": "12",
        "2021-W02": "16",
        "2021-W30": "20",
        "2022-W02": "15",
        "2022-W30": "1",
    }
    cells = make_published_cells(
        *((deaths, "AA", week) for week, deaths in deaths_by_week.items())
    )
    assert answer(excess.excess_winter_deaths, weekly_cells=cells) == [
        ("AA", 2021, 2, 1, 14.0, 10.0, 8.0, 1),
        ("AA", 2022, 1, 1, 15.0, 20.0, -5.0, 2),
    ]


def test_trend_requires_48_observations_in_centred_window(answer):
    # Only the windows centred on weeks 22 to 27 contain all 48 observations.
    cells = make_published_cells(
        *(
            ("58" if week == "2021-W22" else "10", "AA", week)
            for week in iso_week_labels(2021, 48)
        )
    )
    result = answer(timeseries.seasonal_decomposition, weekly_cells=cells)
    assert [result[i] for i in (20, 21, 26, 27)] == [
        ("AA", "2021-W21", 10, None, None, None, None),
        ("AA", "2021-W22", 58, 11.0, 47.0, 11.0, 0.0),
        ("AA", "2021-W27", 10, 11.0, -1.0, 11.0, 0.0),
        ("AA", "2021-W28", 10, None, None, None, None),
    ]


def test_each_cell_has_exactly_one_quality_class(answer):
    cells = make_published_cells(
        *((text,) for text in ["12", " -3.9", None, ":", ": c", "12 p", "12 P", ""])
    )
    assert answer(
        quality.cell_quality_profile, weekly_cells=[*cells, cells[3], cells[5]]
    ) == [("AA", 10, 2, 1, 2, 3, 2, 2, "12 p")]


def test_sex_total_reconciliation_uses_latest_parseable_counts(answer):
    counts_by_week = {
        "2021-W01": "F4 M5 T9 T7 T:",
        "2021-W02": "F4 M5 T8 T9",
        "2021-W03": "F4 m5 T1",
    }
    cells = make_published_cells(
        *(
            (token[1:], "AA", week, token[0])
            for week, tokens in counts_by_week.items()
            for token in tokens.split()
        )
    )
    assert answer(quality.sex_total_reconciliation, weekly_cells=cells) == [
        ("AA", "2021-W01", 4, 5, 7, -2)
    ]


def test_reconciliation_compares_snapshot_max_with_latest_feed_count(answer):
    wide_rows = [
        ("AA", "T", "5", "6", "7", ":"),
        ("AA", "T", "2", "8", None, None),
        ("AA", "", "1", "1", "1", "1"),
    ]
    cells = make_published_cells(
        ("9",), ("5",), ("6", "AA", "2021-W02"), ("3", "AA", "2021-W04")
    )
    weeks = "w2021_01 w2021_02 w2021_03 w2021_04"
    assert answer(
        quality.snapshot_feed_reconciliation,
        weeks,
        weekly_wide=wide_rows,
        weekly_cells=cells,
    ) == [
        ("AA", "T", "2021-W02", 8, 6, "differs"),
        ("AA", "T", "2021-W03", 7, None, "snapshot_only"),
        ("AA", "T", "2021-W04", None, 3, "feed_only"),
    ]


def test_only_direct_members_are_summed(answer):
    areas = [
        ("TOP", "TOP", None),
        ("A", "TOP", None),
        ("B", "TOP", None),
        ("C", "TOP", None),
        ("A1", "A", None),
    ]
    cells = make_published_cells(
        ("10", "TOP"), ("4", "A"), ("5", "B"), ("1", "A1"), ("8", "TOP", "2021-W02")
    )
    assert answer(
        hierarchy.member_sum_reconciliation, weekly_cells=cells, areas=areas
    ) == [
        ("A", "2021-W01", 4, 1, 1, 1, 3),
        ("TOP", "2021-W01", 10, 3, 2, 9, 1),
        ("TOP", "2021-W02", 8, 3, 0, None, None),
    ]


def test_series_stitching_prefers_fewest_hops_and_breaks_ties_by_code(answer):
    areas = [
        ("A", None, "b"),
        ("b", None, "NEW"),
        ("C", None, "NEW"),
        ("X", None, "Y"),
        ("Y", None, "X"),
    ]
    cells = make_published_cells(
        ("1", "A"), ("2", "b"), ("3", "C"), ("4", "A", "2021-W02"), ("5", "X")
    )
    assert answer(hierarchy.recoded_series_stitch, weekly_cells=cells, areas=areas) == [
        ("NEW", "2021-W01", "C", 1, 3),
        ("NEW", "2021-W02", "A", 2, 4),
        ("X", "2021-W01", "X", 0, 5),
    ]


def test_reporting_delay_is_measured_from_iso_week_start(answer):
    # These weeks start on the Mondays at zero-based day-of-year offsets 3 and 10.
    cells = [
        cell(1, "60 p", day=13),
        cell(2, "100", day=50),
        cell(3, "60", week="2021-W02", day=30),
    ]
    assert answer(quality.reporting_timeliness, weekly_cells=cells) == [
        ("AA", 2021, 2, 15.0, 1, 1, 0.75)
    ]


def test_headers_are_compared_in_publication_order(answer):
    tables = make_release_tables(
        ("north", 5, 'b,"a",d,b'),
        ("north", 1, "a,b,c"),
        ("north", 3),
        ("north", 5, "b,d"),
    )
    assert answer(releases.extract_header_drift, **tables) == [
        (1, "north", 2, 3, 1, 1, True),
        (2, "north", None, 3, None, None, None),
        (4, "north", 1, 2, 0, 1, False),
    ]


def test_release_diff_uses_previous_valid_release(answer):
    tables = make_release_tables(
        ("north", 1, "country,w1,w2,w3", "AA,1,2,3"),
        ("north", 2, "geo,w1", "AA,9"),
        ("north", 3, "w4,w3,w2,country", "4,9,2,AA", ",3, 2,AA"),
        ("north", 4, "country,w1"),
    )
    assert answer(releases.extract_release_diff, **tables) == [
        (1, None, 3, 0, 0, 0),
        (3, 1, 1, 1, 1, 1),
        (4, 3, 0, 3, 0, 0),
    ]


def test_unknown_week_allocation_prefers_largest_remainder_then_earliest_week(answer):
    # Allocating 7 deaths with weights 10, 10 and 30 gives quotas of 1.4, 1.4 and 4.2.
    deaths_by_week = {
        "2021-W01": 10,
        "2021-W02": 10,
        "2021-W03": 30,
        "2021-W04": -1,
        "2021-W53": 9,
    }
    deaths_by_week |= {"2021-W99": 7, "2022-W99": 5}
    cells = make_published_cells(
        *((str(deaths), "AA", week, None) for week, deaths in deaths_by_week.items())
    )
    assert [
        row[2:]
        for row in answer(timeseries.unknown_week_allocation, weekly_cells=cells * 2)
    ] == [
        ("2021-W01", 10, 2, 12),
        ("2021-W02", 10, 1, 11),
        ("2021-W03", 30, 4, 34),
        ("2021-W04", -1, 0, -1),
        ("2021-W99", 7, -7, 0),
        ("2022-W99", 5, 0, 5),
    ]
