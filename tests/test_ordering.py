"""Tests for row numbering and lag/lead across partitions, and the revision history built on them."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.support import (
    START,
    assert_same_rows,
    cell,
    make_feed,
    collect_sorted_rows,
    run_sql,
    table,
)
from weekwave.operators.joins import join_salted
from weekwave.operators.ordering import (
    sort_balanced,
    with_offset_value,
    with_row_number,
)
from weekwave.operators.revisions import revision_history
from weekwave.queries.feed import CELL_REVISION_HISTORY_SQL
from weekwave.queries.series import series_points
from weekwave.sources.tables import load_feed

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_row_number(spark.range(1000).repartition(5), [desc("id")])
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert collect_sorted_rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]
    assert collect_sorted_rows(with_row_number(spark.range(0), ["id"])) == []


def test_offset_value_does_not_cross_group_boundaries(spark):
    keyed_df = spark.range(100).withColumn("key", when(col("id") >= 70, "late"))
    result_df = with_offset_value(
        with_row_number(keyed_df, ["key", "id"]), ["key"], -1, col("id"), "before"
    )
    assert collect_sorted_rows(result_df.select("id", "before")) == [
        (i, None if i in (0, 70) else i - 1) for i in range(100)
    ]


def test_balanced_sort_distributes_skewed_key(spark):
    skewed_df = spark.range(80_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS v"
    )
    sorted_pdf = (
        sort_balanced(skewed_df, ["v"])
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert sorted_pdf.v.is_monotonic_increasing
    assert sorted_pdf.task.value_counts().max() < 20_000


def test_large_sort_scales_beyond_shuffle_partition_count(spark, small_tasks):
    input_df = spark.range(40_000).selectExpr("id * 7919 % 40000 AS v")
    sorted_pdf = (
        sort_balanced(input_df, ["v"])
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert list(sorted_pdf.v) == list(range(40_000))
    assert sorted_pdf.task.value_counts().max() < 1500


def test_series_points_are_sorted_by_country_and_date(spark, messy_dir):
    keys = [
        (row.country, row.date) for row in series_points(spark, messy_dir).collect()
    ]
    assert keys == sorted(keys)


@pytest.mark.parametrize("hot_cell_rows", [1, 1000])
def test_new_version_starts_only_when_raw_value_changes(spark, hot_cell_rows):
    cells = [
        cell(1, None),
        cell(2, "5"),
        cell(2, "5"),
        cell(3, "5"),
        cell(5, "5", day=4),
        cell(4, "5 "),
        cell(6, None),
    ]
    history_df = revision_history(make_feed(spark, cells), hot_cell_rows).select(
        "version_no", "cell_id", "deaths", "valid_to"
    )
    days = [START + timedelta(days=n) for n in range(7)]
    assert collect_sorted_rows(history_df) == [
        (1, 1, None, days[2]),
        (2, 2, "5", days[4]),
        (3, 4, "5 ", days[4]),
        (4, 5, "5", days[6]),
        (5, 6, None, None),
    ]


def test_revision_history_matches_sql_with_hot_and_regular_keys(spark, messy_dir):
    history_df = revision_history(load_feed(spark, messy_dir), hot_cell_rows=3)
    assert_same_rows(
        history_df.toArrow(), run_sql(CELL_REVISION_HISTORY_SQL, messy_dir)
    )


def test_salted_join_distributes_skewed_key_without_aqe(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(8000).selectExpr("id", "if(id < 7990, null, id) AS key")
    joined_df = join_salted(
        skewed_df,
        table(spark, "key long, value string", [(None, "hot"), (7999, "cold")]),
        "key",
        "left",
    )
    rows = joined_df.select("value", spark_partition_id()).collect()
    assert Counter(value for value, _ in rows) == {"hot": 7990, "cold": 1, None: 9}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 3500
