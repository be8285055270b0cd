"""Tests for unpivoting, parsing and seasonal aggregation against hand-computed results."""

import pytest

from tests.support import assert_same_rows, cell, make_feed, collect_sorted_rows, table
from weekwave.operators import profiles
from weekwave.operators.ordering import PUBLICATION_ORDER
from weekwave.operators.reshape import parse_cells, parse_wide, unpivot_weeks
from weekwave.operators.series import build_chart_points, build_wide_chart_points
from weekwave.sources.tables import load_wide

MONTHLY_SCHEMA = "country string, month int, avg_deaths double"

# Real monthly means of weekly deaths in Greece (EL) and France, January to December.
GREECE_AND_FRANCE = [
    (1888.0666666666666, 8719.983333333334),
    (1741.3333333333333, 8607.041666666666),
    (1645.7708333333333, 8204.875),
    (1584.9833333333333, 7770.15),
    (1467.2916666666667, 7101.583333333333),
    (1534.7083333333333, 6962.895833333333),
    (1603.95, 7012.816666666667),
    (1555.875, 6915.416666666667),
    (1434.8039215686274, 7108.196078431372),
    (1486.0701754385964, 7540.0526315789475),
    (1659.2291666666667, 7932.395833333333),
    (1780.4705882352941, 8327.019607843138),
]


@pytest.fixture
def real_monthly(spark):
    records = [
        (country, month, mean)
        for month, means in enumerate(GREECE_AND_FRANCE, 1)
        for country, mean in zip(("EL", "FR", "UK"), (*means, None))
    ]
    return table(spark, MONTHLY_SCHEMA, records)


def approx_rows(*expected):
    return [pytest.approx(row, abs=1e-9) for row in expected]


def test_unpivot_handles_mixed_types_and_special_characters_in_column_names(spark):
    schema = "a string, b string, c int, d string, e double, f string"
    wide_df = table(
        spark, schema, [("T", "AA", 1, ":", 2.5, ""), ("F", "", None, None, None, "7 ")]
    )
    wide_df = wide_df.toDF(
        "sex", "country", "2021-W01", "it's `odd`", "a.b\\c", "{Sex}"
    )
    assert collect_sorted_rows(unpivot_weeks(wide_df)) == [
        (None, "{Sex}", "7 "),
        ("AA", "2021-W01", "1"),
        ("AA", "a.b\\c", "2.5"),
        ("AA", "it's `odd`", ":"),
    ]


def test_unpivot_raises_without_week_columns(spark):
    with pytest.raises(ValueError, match="No week column"):
        unpivot_weeks(
            table(spark, "freq string, sex string, unit string, country string", [])
        )


def test_parse_wide_matches_unpivot_then_parse(spark, messy_dir):
    wide_df = load_wide(spark, messy_dir)
    expected_df = parse_cells(unpivot_weeks(wide_df))
    assert collect_sorted_rows(
        parse_wide(wide_df).select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_columnar_unpivot_matches_default_unpivot(spark, data_dir):
    wide_df = load_wide(spark, data_dir)
    assert_same_rows(
        unpivot_weeks(wide_df, columnar=True).toArrow(),
        unpivot_weeks(wide_df).toArrow(),
    )


def test_summary_of_real_monthly_means(real_monthly):
    assert collect_sorted_rows(profiles.summarise_seasons(real_monthly)) == approx_rows(
        (
            "EL",
            "Winter",
            1803.290196078431,
            "Autumn",
            1526.701087891297,
            276.5891081871341,
            False,
        ),
        (
            "FR",
            "Winter",
            8551.348202614381,
            "Summer",
            6963.709722222222,
            1587.6384803921592,
            True,
        ),
        ("UK", None, None, None, None, None, None),
    )


def test_range_of_real_monthly_means(real_monthly):
    assert collect_sorted_rows(
        profiles.compute_monthly_range(real_monthly)
    ) == approx_rows(
        ("EL", 1888.0666666666666, 1434.8039215686274, 453.2627450980392),
        ("FR", 8719.983333333334, 6915.416666666667, 1804.5666666666666),
        ("UK", None, None, None),
    )


def test_chart_points_match_for_wide_and_long_formats(spark):
    schema = "country string, `2021-W02` string, `2021W12` int, note string"
    wide_df = table(
        spark,
        schema,
        [
            ("eu", "9", 3, "1"),
            ("EU", "10", 11, "x"),
            ("", "1", 1, "1"),
            ("AA", ":", None, "2"),
        ],
    )
    assert collect_sorted_rows(build_wide_chart_points(wide_df)) == collect_sorted_rows(
        build_chart_points(parse_wide(wide_df))
    )
    assert [row.deaths for row in build_wide_chart_points(wide_df).collect()] == [11]


def test_undated_cells_are_grouped_under_null_month_and_season(spark):
    monthly_df = profiles.compute_monthly_means(
        parse_cells(
            make_feed(spark, [cell(1, "9", week="note"), cell(2, None, "GONE")])
        )
    )
    assert collect_sorted_rows(monthly_df) == [("AA", None, 1, 9.0)]
    assert collect_sorted_rows(profiles.compute_seasonal_means(monthly_df)) == [
        ("AA", None, 9.0)
    ]
    assert collect_sorted_rows(profiles.summarise_seasons(monthly_df)) == [
        ("AA", None, None, None, None, None, None)
    ]


def test_summary_supports_custom_seasons_and_threshold(spark):
    monthly_df = table(
        spark,
        MONTHLY_SCHEMA,
        [("AA", 1, 10.0), ("AA", 2, 20.0), ("AA", 7, 40.0), ("AA", 9, 99.0)],
    )
    summary_df = profiles.summarise_seasons(
        monthly_df, seasons={"Dry": (1, 2), "Wet": (7, 8)}, threshold=20
    )
    assert collect_sorted_rows(summary_df) == [
        ("AA", "Wet", 40.0, "Dry", 15.0, 25.0, True)
    ]


def test_chart_point_is_overwritten_only_by_parseable_value(spark):
    parsed_df = parse_cells(
        make_feed(
            spark, [cell(1, "30", "EU27_2020"), cell(2, "10", "eu"), cell(3, ":", "EU")]
        )
    )
    assert collect_sorted_rows(
        build_chart_points(parsed_df).select("series", "deaths")
    ) == [("EU", 30)]
    assert collect_sorted_rows(
        build_chart_points(parsed_df, PUBLICATION_ORDER).select("series", "deaths")
    ) == [("EU", 10)]
