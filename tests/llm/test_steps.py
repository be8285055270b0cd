"""Tests for executor shuffle file cleanup after a pipeline step."""

import time
from pathlib import Path

from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from weekwave.llm.steps import finish_step
from weekwave.workspace import checkpoint_dataframe


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_finish_step_preserves_rows_and_removes_shuffle_files(spark):
    def count_by_parity():
        return spark.range(1000).groupBy(col("id") % 2).count()

    existing_files = list_shuffle_files(spark)
    baseline_df = count_by_parity()
    checkpoint_dataframe(baseline_df)
    assert list_shuffle_files(spark) - existing_files

    existing_files = list_shuffle_files(spark)
    deadline = time.monotonic() + 10
    result_df = finish_step(count_by_parity())
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert collect_sorted_rows(result_df) == [(0, 500), (1, 500)]
