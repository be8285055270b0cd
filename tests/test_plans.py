"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from weekwave.operators.series import build_wide_chart_points
from weekwave.queries import cells, hierarchy, models, releases, seasonality, timeseries
from weekwave.sources.tables import load_wide


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_summary_uses_two_partial_aggregations_in_jvm(spark, data_dir):
    plan = get_final_plan(seasonality.anomaly_flags(spark, data_dir))
    assert "ReadSchema: struct<country:string,week_label:string,deaths:string>" in plan
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_avg", plan
            )
        )
        == 2
    )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan and "Sort" not in plan


def test_totals_use_predicate_pushdown_and_partial_aggregation(spark, data_dir):
    plan = get_final_plan(timeseries.seasonal_decomposition(spark, data_dir))
    assert "EqualTo(sex,T)" in plan
    assert "partial_max" in plan
    assert plan.count("Exchange") == 2
    assert plan.count("regexp_replace") == 1


def test_preview_avoids_global_sort(spark, data_dir):
    plan = get_final_plan(seasonality.preview_top(spark, data_dir))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "rangepartitioning" not in plan


def test_country_names_are_broadcast_only_below_threshold(spark, configure, data_dir):
    assert "BroadcastHashJoin" in get_final_plan(
        cells.country_name_lookup(spark, data_dir)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "BroadcastHashJoin" not in get_final_plan(
        cells.country_name_lookup(spark, data_dir)
    )


def test_lines_join_headers_on_salted_key(spark, like_a_cluster, data_dir):
    plan = get_final_plan(releases.csv_scan_wide(spark, data_dir))
    assert re.search(r"SortMergeJoin \[file_id#\d+L, shard#\d+L\]", plan)
    assert "REPARTITION" not in plan


def test_wide_chart_points_use_one_shuffle(spark, data_dir):
    assert (
        get_final_plan(build_wide_chart_points(load_wide(spark, data_dir))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_release_diff_parses_lines_once(spark, data_dir):
    plan = get_final_plan(releases.extract_release_diff(spark, data_dir))
    assert "extract_lines" not in plan
    assert plan.count("Exchange hashpartitioning") <= 8


@pytest.mark.parametrize(
    "query",
    [
        hierarchy.member_sum_reconciliation,
        models.harmonic_baseline_fit,
        models.provisional_count_nowcast,
    ],
)
def test_queries_reusing_totals_scan_feed_once(spark, data_dir, query):
    plan = get_final_plan(query(spark, data_dir))
    assert len(re.findall(r"FileScan parquet .*weekly_cells", plan)) == 1
