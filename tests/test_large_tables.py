"""Tests for partition sizes, shuffle counts and scan counts on tables that span multiple tasks."""

import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_arrow_table, cell, make_feed, collect_sorted_rows, table
from weekwave.operators import repeats
from weekwave.operators.repeats import (
    deduplicate_publications,
    preaggregate_hot_keys,
    deduplicate_feed,
)
from weekwave.operators.series import build_wide_chart_points
from weekwave.plans.incremental import CurrentCells, CurrentMonthlyMeans
from weekwave.plans.publishing import split_feed
from weekwave.plans.seasonality_run import run_seasonality
from weekwave.sources import stored_table
from weekwave.sources.tables import load_feed
from weekwave.streaming.ingest import CellIngest

WEEKS = [f"2021-W{week:02d}" for week in range(1, 51)]


def count_rows_per_partition(df):
    return [n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()]


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's metrics for each stage it executes."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    executed_ids = [
        stage_id
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks
    ]
    status_store = sc._jsc.sc().statusStore()
    return [status_store.lastStageAttempt(stage_id) for stage_id in executed_ids]


def count_full_shuffles(spark, action):
    """Count the stages of ``action`` that shuffle more than 4,500 rows (90% of a ``panel``)."""
    return sum(
        stage.shuffleWriteRecords() > 4500
        for stage in collect_stage_metrics(spark, action)
    )


def count_full_scans(spark, action):
    """Count the stages of ``action`` that read more than 4,500 rows (90% of a ``panel``) from files."""
    return sum(
        stage.inputRecords() > 4500 for stage in collect_stage_metrics(spark, action)
    )


def write_and_load_feed(spark, data_dir, cells):
    pq.write_table(
        make_arrow_table("weekly_cells", cells), data_dir / "weekly_cells.parquet"
    )
    return load_feed(spark, str(data_dir))


def panel(first_id, deaths):
    """Build one feed row for each of 5,000 cells (100 countries by 50 weeks)."""
    return [
        cell(first_id + i, deaths, f"C{i % 100}", WEEKS[i // 100]) for i in range(5000)
    ]


def test_chart_points_are_evenly_partitioned_without_splitting_series(
    spark, small_tasks
):
    wide_df = spark.range(400, numPartitions=1).selectExpr(
        "string(id) AS country", *(f"id AS `{w}`" for w in WEEKS)
    )
    points_df = build_wide_chart_points(wide_df)
    partition_sizes = count_rows_per_partition(points_df)
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 1200
    assert points_df.select("series", spark_partition_id()).distinct().count() == 400


def test_columns_with_same_date_produce_one_chart_point(spark):
    schema = "country string, `2021-W02` string, note string, `2021W12` string"
    wide_df = table(
        spark,
        schema,
        [
            ("eu", "5", "99", ":"),
            ("EU27_2020", "1", None, "7"),
            ("AA", None, "3", None),
        ],
    )
    assert collect_sorted_rows(build_wide_chart_points(wide_df)) == [
        ("EU", "EU", date(2021, 1, 8), 7)
    ]
    assert (
        collect_sorted_rows(build_wide_chart_points(wide_df.select("country", "note")))
        == []
    )


def test_run_seasonality_writes_sorted_panel_files_of_bounded_size(
    spark, small_tasks, tmp_path
):
    csv_rows = [
        ["country", *reversed(WEEKS)],
        *([f"C{i}", *map(str, range(len(WEEKS)))] for i in range(400)),
    ]
    (tmp_path / "weekly.csv").write_text("\n".join(map(",".join, csv_rows)))
    run_seasonality(spark, str(tmp_path / "weekly.csv"), str(tmp_path / "out"))
    part_tables = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("out/panels/panel=reszta/part-*")
    ]
    assert sum(map(len, part_tables)) == 20_000 and max(map(len, part_tables)) <= 1200
    assert all(
        points == points.sort_by([("series", "ascending"), ("date", "ascending")])
        for points in part_tables
    )


def test_ingest_shuffles_batch_once(spark, small_tasks, like_a_cluster, tmp_path):
    job = CellIngest(spark, str(tmp_path))
    job.apply(job.changes(make_feed(spark, panel(0, "5")[:100])), 0)
    batch = job.changes(make_feed(spark, panel(0, "5") + panel(0, "5")[-100:]))
    assert count_full_shuffles(spark, lambda: job.apply(batch, 1)) == 1
    assert collect_sorted_rows(job.read().select("cell_id", "deaths")) == [
        (i, 5) for i in range(5000)
    ]


def test_ingest_scans_batch_once_without_rereading_output(spark, small_tasks, tmp_path):
    job = CellIngest(spark, str(tmp_path / "job"))
    job.apply(job.changes(make_feed(spark, panel(0, "5")[:100])), 0)
    batch = job.changes(write_and_load_feed(spark, tmp_path, panel(0, "5")))
    n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert count_full_scans(spark, lambda: job.apply(batch, 1)) == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached
    assert collect_sorted_rows(job.read().select("cell_id")) == [
        (i,) for i in range(5000)
    ]


def test_ingest_deduplicates_only_against_stored_ids(spark, tmp_path):
    job = CellIngest(spark, str(tmp_path))
    initial_cells = [
        cell(None, "1", day=0),
        cell(1, None),
        cell(2, "", None, None, None),
        cell(-1, "3"),
        cell(-1, "3"),
    ]
    for batch_id, cells in enumerate(
        [
            [],
            initial_cells,
            [cell(64, None)],
            [*initial_cells, cell(1, "4"), cell(64, "5")],
            [],
        ]
    ):
        job.apply(job.changes(make_feed(spark, cells)), batch_id)
    stored_df = job.read().select("cell_id", "country", "deaths")
    assert collect_sorted_rows(stored_df) == [
        (-1, "AA", 3),
        (1, "AA", 4),
        (2, None, None),
        (64, "AA", 5),
    ]


def test_hot_key_duplicates_are_preaggregated(spark, small_tasks):
    cells = panel(0, "5")
    skewed_df = make_feed(spark, cells + cells[:1] * 5000)
    assert (
        preaggregate_hot_keys(
            skewed_df, ["cell_id"], lambda hot_df: hot_df.distinct(), 10_000
        ).count()
        == 5000
    )
    assert (
        collect_sorted_rows(deduplicate_publications(skewed_df, 10_000).drop("word"))
        == cells
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_monthly_means_shuffle_batch_and_stored_cells_once_each(
    spark, small_tasks, like_a_cluster, monkeypatch, tmp_path, broadcast_keys
):
    monkeypatch.setattr(
        stored_table, "_MAX_BROADCAST_KEYS", broadcast_keys, raising=False
    )
    means = CurrentMonthlyMeans(spark, str(tmp_path))
    means.apply(
        make_feed(
            spark,
            [*panel(0, "5"), cell(-1, "1", None, None), cell(-2, "3", "UNTOUCHED")],
        )
    )
    batch = make_feed(spark, [*panel(5000, "7"), cell(10_000, "9", None, None)])
    assert count_full_shuffles(spark, lambda: means.apply(batch)) == 2
    assert collect_sorted_rows(means.read().groupBy("avg_deaths").sum("n_counts")) == [
        (3.0, 1),
        (7.0, 5000),
        (9.0, 1),
    ]
    assert (
        spark.read.parquet(str(max(tmp_path.glob("monthly/commit=*"))))
        .filter("country = 'UNTOUCHED'")
        .isEmpty()
    )


def test_monthly_means_find_affected_months_in_one_scan(spark, small_tasks, tmp_path):
    means = CurrentMonthlyMeans(spark, str(tmp_path / "means"))
    current_cells = CurrentCells(spark, str(tmp_path / "cells"))
    keys = [(f"C{i}", week) for i in range(500) for week in WEEKS[:10]]
    means.apply(make_feed(spark, [cell(i, "5", *key) for i, key in enumerate(keys)]))
    batch = write_and_load_feed(
        spark, tmp_path, [cell(5000 + i, "7", *key) for i, key in enumerate(keys)]
    )
    n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    # In addition to the cell upsert, one scan finds the affected months and one recomputes them.
    assert (
        count_full_scans(spark, lambda: means.apply(batch))
        == count_full_scans(spark, lambda: current_cells.apply(batch)) + 2
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached
    assert collect_sorted_rows(means.read().groupBy("avg_deaths").sum("n_counts")) == [
        (7.0, 5000)
    ]


def test_monthly_means_preserve_null_keys_with_many_countries_duplicates_and_empty_batches(
    spark, tmp_path
):
    means = CurrentMonthlyMeans(spark, str(tmp_path))
    means.apply(make_feed(spark, []))
    means.apply(
        make_feed(
            spark,
            [
                cell(-1, "1", None),
                cell(-2, "2", "", None),
                cell(-3, "3", "C1 untouched"),
            ],
        )
    )
    null_key_cells = [cell(300, "9", None, sex=None), cell(301, "", "", None)]
    means.apply(
        make_feed(
            spark, [*(cell(i, "7", f"C{i}") for i in range(300)), *null_key_cells] * 2
        )
    )
    means.apply(make_feed(spark, []))
    assert means.read().filter("n_counts = 1 AND avg_deaths = 7").count() == 300
    expected_other_rows = [
        (None, 1, 2, 5.0),
        ("", None, 0, None),
        ("C1 untouched", 1, 1, 3.0),
    ]
    assert (
        collect_sorted_rows(means.read().filter("NOT avg_deaths <=> 7"))
        == expected_other_rows
    )


def test_current_cells_shuffle_batch_once_and_merge_by_key_range(
    spark, small_tasks, like_a_cluster, tmp_path
):
    current_cells = CurrentCells(spark, str(tmp_path))
    assert (
        count_full_shuffles(
            spark, lambda: current_cells.apply(make_feed(spark, panel(5000, "7")))
        )
        == 1
    )
    hot_key_updates = [cell(10_000 + i, str(i), "EU", sex=None) for i in range(3000)]
    current_cells.apply(
        make_feed(spark, [*panel(0, "5"), *hot_key_updates, cell(20_000, None, "C0")])
    )
    assert collect_sorted_rows(current_cells.read().groupBy("deaths").count()) == [
        ("2999", 1),
        ("7", 4999),
    ]
    countries = [row.country for row in current_cells.read().collect()]
    assert countries == sorted(countries)


def test_current_cells_scan_batch_only_for_key_counts_range_bounds_and_rows(
    spark, small_tasks, monkeypatch, tmp_path
):
    # Small tasks need a higher sampling fraction.
    monkeypatch.setattr(repeats, "_FIRST_FRACTION", 1.0, raising=False)
    current_cells = CurrentCells(spark, str(tmp_path / "cells"))
    batch = write_and_load_feed(spark, tmp_path, panel(0, "5"))
    assert count_full_scans(spark, lambda: current_cells.apply(batch)) == 3
    assert collect_sorted_rows(current_cells.read().select("cell_id")) == [
        (i,) for i in range(5000)
    ]


def test_current_cells_ignore_missing_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    current_cells = CurrentCells(spark, str(tmp_path))
    for cells in (
        [],
        [cell(1, "1", None), cell(2, "2", week=None)],
        [cell(3, "", "", "", None)] * 2,
        [],
    ):
        current_cells.apply(make_feed(spark, cells))
    assert collect_sorted_rows(current_cells.read().drop("published_at")) == [
        ("", None, "", "", 3)
    ]


def test_sample_key_counts_estimates_hot_keys_and_counts_rows_exactly(spark):
    skewed_df = spark.range(1_000_003, numPartitions=4).selectExpr(
        "if(id % 5 = 0, NULL, id) AS key", "'T' AS sex"
    )
    n_rows, fraction, frequent_keys = repeats.sample_key_counts(
        skewed_df, ["key", "sex"]
    )
    assert n_rows == 1_000_003
    assert frequent_keys.select(["key", "sex"]).to_pylist() == [
        {"key": None, "sex": "T"}
    ]
    assert frequent_keys["draws"].to_pylist() == [
        pytest.approx(200_000 * fraction, rel=0.3)
    ]
    assert [
        repeats.sample_key_counts(skewed_df.limit(n), ["key"]).n_rows for n in (0, 3)
    ] == [0, 3]


@pytest.mark.parametrize("fraction", [0.001, 1.0])
def test_hot_null_key_is_preaggregated_regardless_of_sampling_fraction(
    spark, small_tasks, fraction
):
    skewed_df = spark.range(10_000).selectExpr("if(id % 5 = 0, NULL, id DIV 5) AS key")
    key_counts = repeats.sample_key_counts(skewed_df, ["key"], fraction)
    assert (
        preaggregate_hot_keys(
            skewed_df,
            ["key"],
            lambda hot_df: hot_df.distinct(),
            key_counts.n_rows,
            key_counts,
        ).count()
        == 8001
    )


def test_split_feed_shuffles_only_duplicates(spark, tmp_path):
    cells = [*panel(0, "5"), cell(5000, "-1")]
    assert (
        count_full_shuffles(
            spark,
            lambda: split_feed(make_feed(spark, cells + cells[::100]), str(tmp_path)),
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "accepted")).select("cell_id")
    ) == [(i,) for i in range(5000)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("cell_id", "reason")
    ) == [(5000, "negative")]


@pytest.mark.parametrize("max_broadcast_words", [0, 100])
def test_deduplicate_feed_removes_any_number_of_duplicates(spark, max_broadcast_words):
    copies_by_id = {
        None: 2,
        -(2**63): 2,
        -1: 2,
        0: 1,
        1: 2,
        64: 3,
        65: 1,
        128: 4,
        192: 2,
        193: 5,
        256: 1,
        2**63 - 1: 3,
    }
    feed_df = make_feed(
        spark,
        [
            cell(cell_id, "5", day=0)
            for cell_id, n in copies_by_id.items()
            for _ in range(n)
        ],
    )
    assert collect_sorted_rows(deduplicate_feed(feed_df, max_broadcast_words)) == [
        cell(cell_id, "5", day=0) for cell_id in copies_by_id
    ]
