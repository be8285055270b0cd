"""Per-country NumPy model fitting, for models that cannot be expressed in SQL."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import weekwave

Columns = Mapping[str, np.ndarray]


def register_package_by_value() -> None:
    """Pickle this package's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(weekwave)


def fit_per_country(
    df: DataFrame, fit_func: Callable[[Columns], Columns], schema: str
) -> DataFrame:
    """Apply ``fit_func`` to each country's columns.

    ``fit_func`` receives rows in arbitrary order and must return the columns in ``schema``. NaN is converted to null.
    ``df`` must already be aggregated, so that the row count per country is bounded by the date range.
    """
    output_schema = StructType.fromDDL(f"country string, {schema}")
    fitted_fields = list(to_arrow_schema(output_schema))[1:]
    input_cols = [name for name in df.columns if name != "country"]

    def fit_group(group: pa.Table) -> pa.Table:
        fitted = fit_func({name: group[name].to_numpy() for name in input_cols})
        columns = [
            pa.array(fitted[field.name], field.type, from_pandas=True)
            for field in fitted_fields
        ]
        return pa.table(
            [pa.repeat(group["country"][0], len(columns[0])), *columns],
            names=output_schema.names,
        )

    register_package_by_value()
    return df.groupBy("country").applyInArrow(fit_group, output_schema)
