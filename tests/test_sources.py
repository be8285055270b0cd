"""Tests for output replacement and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.support import collect_sorted_rows, table
from weekwave.sources.file_system import replacing
from weekwave.workspace import new_scratch_path, get_checkpoint_dir


def test_previous_output_is_readable_during_replacement_and_archived(spark, tmp_path):
    with replacing(spark, str(tmp_path), "ids") as staging_path:
        spark.range(3).write.parquet(staging_path)
    with replacing(spark, str(tmp_path), "ids") as staging_path:
        spark.read.parquet(str(tmp_path / "ids")).filter("id = 1").write.parquet(
            staging_path
        )
    (archived_path,) = (tmp_path / "_earlier").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "ids"))) == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(str(archived_path))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not any((tmp_path / "_drafts").iterdir())


def test_failed_write_preserves_previous_output(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/part-0").write_text("good")
    with pytest.raises(RuntimeError, match="planned stop"), replacing(
        spark, str(tmp_path), "report"
    ) as staging_path:
        Path(staging_path).mkdir(parents=True)
        Path(staging_path, "part-0").write_text("half")
        raise RuntimeError("planned stop")
    assert (tmp_path / "report/part-0").read_text() == "good"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
