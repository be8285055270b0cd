"""Spark session factory for the CLI, tests and notebooks."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``.

    The library works with any session and requires no special configuration.
    """
    builder = SparkSession.builder.appName("weekwave").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
