"""Check that approximate aggregations match the exact results within their error bounds."""

import numpy as np

from tests.support import run_sql
from weekwave.operators.sketches import compute_monthly_quantiles
from weekwave.queries import sketches
from weekwave.queries.sql_parts import PARSED_FEED, PARSED_WIDE, points_sql


def assert_is_quantile(value, counts, q):
    counts = np.asarray(counts)
    assert value in counts
    assert (counts < value).sum() <= (q + 0.01) * len(counts) + 1
    assert (counts <= value).sum() >= (q - 0.01) * len(counts) - 1


def test_monthly_quantiles(spark, any_dir):
    sql = f"""SELECT country, month, list(deaths) AS counts FROM {PARSED_FEED}
        WHERE deaths IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
    exact_by_key = {
        (row["country"], row["month"]): row["counts"]
        for row in run_sql(sql, any_dir).to_pylist()
    }
    result = sketches.monthly_quantiles_approx(spark, any_dir).collect()
    assert len(result) == len(exact_by_key)
    for row in result:
        counts = exact_by_key[row.country, row.month]
        assert row.n_counts == len(counts)
        assert row.p10 <= row.p50 <= row.p90
        for value, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert_is_quantile(value, counts, q)


def test_quantile_sketches_merge_across_partitions(spark):
    size = 400_000
    parsed_df = spark.range(size, numPartitions=40).selectExpr(
        "'EU' AS country",
        "1 AS month",
        "date'2020-01-01' AS date",
        f"int(id * 7919 % {size}) AS deaths",
    )
    row = compute_monthly_quantiles(parsed_df).first()
    for value, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
        assert_is_quantile(value, np.arange(size), q)


def test_shared_panel_bands(spark, any_dir):
    sql = f"""SELECT date, list(deaths) AS counts FROM (
        SELECT series, date, max(deaths) AS deaths FROM {points_sql(PARSED_WIDE)} WHERE panel = 'reszta' GROUP BY ALL)
        GROUP BY date"""
    exact_by_key = {
        row["date"]: row["counts"] for row in run_sql(sql, any_dir).to_pylist()
    }
    result = sketches.shared_panel_bands_approx(spark, any_dir).collect()
    assert len(result) == len(exact_by_key)
    for row in result:
        counts = exact_by_key[row.date]
        assert (row.n_series, row.min_deaths, row.max_deaths) == (
            len(counts),
            min(counts),
            max(counts),
        )
        for value, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(value, counts, q)


def test_reporting_coverage(spark, any_dir):
    sql = f"""SELECT year, month, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
            count(DISTINCT [country, sex, week_label]) AS n_cells
        FROM (SELECT *, year(date) AS year FROM {points_sql(PARSED_FEED)}) GROUP BY ROLLUP (year, month)"""
    exact_by_key = {
        (row["year"], row["month"]): row for row in run_sql(sql, any_dir).to_pylist()
    }
    result = sketches.reporting_coverage_approx(spark, any_dir).collect()
    assert len(result) == len(exact_by_key)
    for row in result:
        expected = exact_by_key[row.year, row.month]
        assert row.n_rows == expected["n_rows"]
        for column in ("n_countries", "n_cells"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )
