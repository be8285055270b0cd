"""Tukey's median polish of each country's year-by-month table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, median

from weekwave.operators.partitioning import repartition_by_keys
from weekwave.operators.profiles import compute_monthly_means


def median_polish(totals: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose monthly means into ``year_level + month_effect + residual``, robust to a few outlier months.

    Each iteration moves every year's median residual into its level, then every month's into its effect. The table
    is partitioned by country once, so iterations only sort within those partitions.
    """
    table = (
        compute_monthly_means(
            repartition_by_keys(totals, "country"), ("country", "year")
        )
        .drop("n_counts")
        .withColumns(
            {
                "year_level": lit(0.0),
                "month_effect": lit(0.0),
                "residual": col("avg_deaths"),
            }
        )
    )
    for _ in range(iterations):
        for dimension, effect in (("year", "year_level"), ("month", "month_effect")):
            table = table.withColumn(
                "median",
                median("residual").over(Window.partitionBy("country", dimension)),
            )
            table = table.withColumns(
                {
                    effect: col(effect) + col("median"),
                    "residual": col("residual") - col("median"),
                }
            )
    return table.drop("median")
