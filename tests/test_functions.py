"""Unit tests for cell parsing, week labels, seasons and series names."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import iso_week_labels, table
from weekwave.functions import seasons, weeks
from weekwave.functions.cells import cell_class, count_of, split_fields
from weekwave.functions.panels import DEFAULT_LAYOUT, PanelLayout

text_batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    return dict(
        table(spark, f"x {data_type}", [(x,) for x in inputs])
        .select("x", column_fn(col("x")))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_of(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "123": 123,
        "123 ": 123,
        "\t123\n": 123,
        "+5": 5,
        "0012": 12,
        "12.7": 12,
        "12.": 12,
        "-12.7": -12,
    }
    valid_cases |= {
        ".5": 0,
        ".": 0,
        "-.5": 0,
        "2147483647": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        ":",
        ": ",
        "123 p",
        "1e3",
        "1,234",
        "1 2",
        "2147483648",
        "",
        " ",
        "-",
        "12\xa0",
        "12\x01",
        "１２",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, count_of, expected) == expected


@text_batch_settings
@given(st.lists(st.text("0123456789+-. \t\x00:e", max_size=12), min_size=100))
def test_count_of_matches_python_reference(spark, texts):
    def parse_count(text):
        match = re.fullmatch(r"([+-]?)(?=[\d.])(\d*)(\.\d*)?", text.strip(" \t"))
        value = match and int(f"{match[1]}0{match[2]}")
        return value if match and -(2**31) <= value < 2**31 else None

    assert evaluate_column_function(spark, count_of, texts) == {
        text: parse_count(text) for text in texts
    }


def test_cell_class(spark):
    expected = {
        None: "null",
        " 7": "readable",
        " : z": "marker",
        "12 ep ": "flagged",
        "12  p": "other",
        "": "other",
    }
    assert evaluate_column_function(spark, cell_class, expected) == expected


@text_batch_settings
@given(st.lists(st.text('a,," \\', max_size=12), min_size=100))
def test_split_fields_matches_python_reference(spark, lines):
    def parse_fields(line):
        fields, in_quotes = [""], False
        for char in line:
            if char == '"':
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += char
        return fields

    assert evaluate_column_function(spark, split_fields, lines) == {
        line: parse_fields(line) for line in lines
    }


def test_week_date(spark):
    expected = {
        "2021-W01": date(2021, 1, 1),
        "2020-W40": date(2020, 9, 30),
        "2021-W40": date(2021, 10, 1),
        "2020-W53": date(2020, 12, 30),
        "2015-W53": date(2015, 12, 31),
        "2020-W00": date(2019, 12, 25),
        "2020-W99": date(2021, 11, 17),
        "2020W12": date(2020, 1, 8),
        "2020-w2 and more": date(2020, 1, 8),
    } | dict.fromkeys(
        ["note", "2020", "2020-Wxx", "+202-W01", " 202-W01", "W07-2018", "", None]
    )
    assert evaluate_column_function(spark, weeks.week_date, expected) == expected


def test_is_iso_week(spark):
    valid = ["2021-W01", "2021-W52", "2020-W53"]
    invalid = ["2021-W53", "2021-W00", "2021-W1", "2021-W01\n", "abcd-W53"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate_column_function(spark, weeks.is_iso_week, expected) == expected


def test_iso_week_index_is_consecutive_and_round_trips(spark):
    labels = iso_week_labels(1965, 4000)
    indexes = evaluate_column_function(
        spark,
        lambda label: weeks.iso_week_index(*weeks.parse_year_and_week(label)),
        labels,
    )
    first_index = -labels.index("1970-W01")
    assert indexes == {label: first_index + i for i, label in enumerate(labels)}
    assert evaluate_column_function(
        spark, weeks.iso_label, indexes.values(), "int"
    ) == {i: label for label, i in indexes.items()}


def test_season_of(spark):
    season_names = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    expected = dict(enumerate(season_names, 1)) | {0: None, 13: None, None: None}
    assert (
        evaluate_column_function(spark, seasons.season_of, expected, "int") == expected
    )


@pytest.mark.parametrize(
    "means, expected",
    [
        ((1.0, 4.0, 0.5, 2.0), ("Spring", "Summer", 4.0)),
        ((2.0, 2.0, 2.0, 2.0), ("Winter", "Winter", 2.0)),
        ((0.3, 0.1 + 0.2, 0.1, 0.1 - 1e-12), ("Winter", "Summer", 0.3)),
        ((None, None, -3.0, None), ("Summer", "Summer", -3.0)),
        ((None, None, None, None), (None, None, None)),
    ],
)
def test_peak_and_trough(spark, means, expected):
    pairs = seasons.season_values()
    peak_season = seasons.peak(pairs)["season"]
    trough_season = seasons.trough(pairs)["season"]
    means_df = table(
        spark, "Winter double, Spring double, Summer double, Autumn double", [means]
    )
    assert (
        tuple(
            means_df.select(
                peak_season, trough_season, seasons.get_season_value(pairs, peak_season)
            ).first()
        )
        == expected
    )


def test_anomaly_threshold_is_exclusive(spark):
    expected = {1500.0: False, 1500.0000000000002: False, 1500.01: True, None: None}
    assert (
        evaluate_column_function(spark, seasons.is_anomaly, expected, "double")
        == expected
    )


def test_default_layout_maps_series_and_panels(spark):
    expected_series = {
        "eu": "EU",
        "Eu27_2020": "EU",
        "pl": "PL",
        "DE ": "DE ",
        "it": "it",
        "IT": "IT",
        None: None,
    }
    assert (
        evaluate_column_function(spark, DEFAULT_LAYOUT.series_of, expected_series)
        == expected_series
    )
    expected_panels = {
        "EU": "EU",
        "PL": "PL",
        "FR": "FR",
        "DE": "DE",
        "DE ": "reszta",
        "IT": "reszta",
    }
    assert (
        evaluate_column_function(spark, DEFAULT_LAYOUT.panel_of, expected_panels)
        == expected_panels
    )


def test_long_featured_code_matches_case_insensitively(spark):
    layout = PanelLayout({"Österreich_und_Liechtenstein_zusammen": "ALPS"}, "rest")
    codes_df = table(
        spark,
        "country string",
        [("öSTERREICH_UND_liechtenstein_ZUSAMMEN",), ("österreich",), (None,)],
    )
    series = [
        name for (name,) in codes_df.select(layout.series_of(col("country"))).collect()
    ]
    assert series == ["ALPS", "österreich", None]
