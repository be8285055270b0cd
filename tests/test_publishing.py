"""Tests for the accepted and quarantine tables written by the batch jobs."""

from tests.support import START, cell, make_feed, collect_sorted_rows, table
from weekwave.operators.reshape import unpivot_weeks
from weekwave.plans.publishing import validate_and_quarantine_releases, split_feed
from weekwave.sources.tables import load_feed


def test_every_feed_record_is_accepted_or_quarantined(spark, messy_dir, tmp_path):
    feed_df = load_feed(spark, messy_dir)
    accepted_df, quarantine_df = split_feed(feed_df, str(tmp_path))
    stored_ids_df = accepted_df.select("cell_id").union(quarantine_df.select("cell_id"))
    assert collect_sorted_rows(stored_ids_df) == collect_sorted_rows(
        feed_df.select("cell_id").distinct()
    )

    accepted_df, quarantine_df = split_feed(
        make_feed(spark, [cell(1, " 12.9"), cell(2, "-1")]), str(tmp_path)
    )
    assert collect_sorted_rows(accepted_df.select("cell_id", "deaths")) == [(1, 12)]
    assert collect_sorted_rows(quarantine_df.select("cell_id", "deaths", "reason")) == [
        (2, "-1", "negative")
    ]


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    lines_by_file = {
        1: ["country,2021-W01", 'AA,"1,5"', "AA", "", "AA,1,2"],
        2: ["geo,2021-W01", "AA,1"],
        3: ["sex,country"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, 1)
    ] + [(4, 2, "AA,1")]
    files_df = table(
        spark,
        "extract_files",
        [(file_id, "office", "f.csv", START) for file_id in range(1, 6)],
    )
    validation_df = validate_and_quarantine_releases(
        files_df, table(spark, "extract_lines", lines), str(tmp_path)
    )

    assert [row[1] for row in collect_sorted_rows(validation_df)] == [
        "ok",
        "no_key",
        "no_weeks",
        "empty",
        "empty",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "line_quarantine")).drop("line_text")
    ) == [
        (1, 3, "short_line"),
        (1, 5, "long_line"),
        (2, 1, "no_key"),
        (2, 2, "no_key"),
        (3, 1, "no_weeks"),
        (4, 2, "empty"),
    ]
