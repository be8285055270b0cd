"""Tests for incremental table updates with late-arriving, replayed and interrupted batches."""

from datetime import timedelta

import pytest

from tests.support import START, cell, make_feed, collect_sorted_rows, table
from weekwave.plans.incremental import CurrentCells, CurrentMonthlyMeans, ReleasedCells


def test_late_arriving_stale_row_does_not_restore_deleted_cell(spark, tmp_path):
    current_cells = CurrentCells(spark, str(tmp_path))
    first_batch = make_feed(spark, [cell(1, "10"), cell(2, "20", sex=None)])
    current_cells.apply(first_batch)
    current_cells.apply(make_feed(spark, [cell(5, None), cell(6, ":", sex=None)]))
    current_cells.apply(make_feed(spark, [cell(3, "11")]))
    current_cells.apply(first_batch)
    assert collect_sorted_rows(
        current_cells.read().select("sex", "deaths", "cell_id")
    ) == [(None, ":", 6)]

    CurrentCells(spark, str(tmp_path)).apply(make_feed(spark, [cell(7, "12")]))
    assert collect_sorted_rows(
        current_cells.read().select("sex", "deaths", "cell_id")
    ) == [(None, ":", 6), ("T", "12", 7)]


def test_only_affected_months_are_rewritten(spark, tmp_path):
    means = CurrentMonthlyMeans(spark, str(tmp_path))
    means.apply(
        make_feed(
            spark, [cell(1, "10"), cell(2, "20", week="2021-W20"), cell(3, "5", "BB")]
        )
    )
    means.apply(make_feed(spark, [cell(4, "30", week="2021-W02")]))
    last_commit = max(tmp_path.glob("monthly/commit=*"))
    assert collect_sorted_rows(spark.read.parquet(str(last_commit)).drop("part")) == [
        ("AA", 1, 2, 2, 20.0)
    ]


@pytest.mark.parametrize("commit_no", [1, 2])
def test_monthly_means_apply_updates_and_deletes_after_failed_commit(
    spark, tmp_path, stop_at_commit, commit_no
):
    means = CurrentMonthlyMeans(spark, str(tmp_path))
    first_batch = make_feed(
        spark,
        [
            cell(1, "10"),
            cell(2, "20", week="2021-W02"),
            cell(3, "5", "BB"),
            cell(4, "7", None, None),
        ],
    )
    second_batch = make_feed(
        spark, [cell(5, "40"), cell(6, None, "BB"), cell(7, ":", None, None)]
    )
    means.apply(first_batch)
    stop_at_commit(commit_no, takes_effect=False)
    with pytest.raises(RuntimeError, match="planned stop"):
        means.apply(second_batch)
    assert collect_sorted_rows(means.read()) == [
        (None, None, 1, 7.0),
        ("AA", 1, 2, 15.0),
        ("BB", 1, 1, 5.0),
    ]

    means.apply(second_batch)
    means.apply(first_batch)
    assert collect_sorted_rows(means.read()) == [
        (None, None, 0, None),
        ("AA", 1, 2, 30.0),
    ]


def test_release_loading_is_idempotent_and_order_independent(
    spark, tmp_path, stop_at_commit
):
    files_df = table(
        spark,
        "extract_files",
        [(n, "office", "f.csv", START + timedelta(days=-n)) for n in (1, 2)],
    )
    header = "country,2021-W01,2021-W02,2021-W03"
    lines_df = table(
        spark,
        "extract_lines",
        [(1, 1, header), (1, 2, "AA,9,:,"), (2, 1, header), (2, 2, "AA,1,2,3")],
    )
    released_cells = ReleasedCells(spark, str(tmp_path))
    released_cells.apply(files_df.filter("file_id = 1"), lines_df)
    stop_at_commit(2, takes_effect=False)
    with pytest.raises(RuntimeError, match="planned stop"):
        released_cells.apply(files_df, lines_df)
    assert collect_sorted_rows(released_cells.loaded_files()) == [(1,)]

    released_cells.apply(files_df, lines_df)
    stored_files = released_cells.read().inputFiles()
    released_cells.apply(files_df, lines_df)
    assert sorted(released_cells.read().inputFiles()) == sorted(stored_files)
    assert collect_sorted_rows(released_cells.loaded_files()) == [(1,), (2,)]
    assert [row[3:] for row in collect_sorted_rows(released_cells.read())] == [
        ("9", 1),
        (":", 1),
        ("3", 2),
    ]
