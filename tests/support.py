"""Helpers for building small test inputs and comparing results."""

from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekwave.operators.totals import with_calendar
from weekwave.queries.sql_parts import TOTALS
from weekwave.sources.tables import SCHEMAS

START = datetime(2021, 1, 1)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, "weekly_wide"]:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(result):
    non_float_columns = [
        field.name for field in result.schema if not pa.types.is_floating(field.type)
    ]
    return result.sort_by(
        [
            (name, "ascending")
            for name in non_float_columns
            if not pa.types.is_nested(result[name].type)
        ]
    )


def _assert_same_values(actual, expected, name):
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field in actual.type.names:
            _assert_same_values(
                actual.field(field), expected.field(field), f"{name}.{field}"
            )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            1e-9,
            1e-7,
            equal_nan=False,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, in any row order and within float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def collect_sorted_rows(df):
    """Collect the rows as tuples in a deterministic order, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples; ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark, schema, records):
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def cell(cell_id, deaths, country="AA", week="2021-W01", sex="T", day=None):
    """Build a feed row published ``day`` days after ``START``; ``day`` defaults to ``cell_id``."""
    return (
        cell_id,
        "W",
        sex,
        "NR",
        country,
        week,
        deaths,
        START + timedelta(days=cell_id if day is None else day),
    )


def make_feed(spark, cells):
    return table(spark, "weekly_cells", cells)


def iso_week_labels(first_year, n_weeks):
    """Return ``n_weeks`` consecutive ISO week labels, starting at week 1 of ``first_year``."""
    first_monday = date.fromisocalendar(first_year, 1, 1)
    return [
        (first_monday + timedelta(weeks=i)).strftime("%G-W%V") for i in range(n_weeks)
    ]


def totals(spark, series, first_year=2015):
    """Build a weekly totals DataFrame from ``{country: consecutive values}``; ``None`` marks a missing week."""
    records = [
        (country, label, int(value))
        for country, values in series.items()
        for label, value in zip(iso_week_labels(first_year, len(values)), values)
        if value is not None
    ]
    return with_calendar(
        table(spark, "country string, week_label string, deaths int", records)
    )


def read_output_lines(output_dir):
    """Read all lines from the part files in ``output_dir``, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


@cache
def totals_frame(data_dir):
    """Compute the weekly totals for ``data_dir`` with DuckDB and return a pandas DataFrame."""
    sql = f"SELECT country, week_label, year, week_num, month, date, deaths::BIGINT AS deaths FROM {TOTALS}"
    return run_sql(sql, data_dir).to_pandas()
