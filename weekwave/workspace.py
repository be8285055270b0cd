"""Shared storage for checkpoints and intermediate files, which must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, registered for ``DataFrame.checkpoint``.

    Only a session that runs on one machine may go without the setting; it gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    registered_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or registered_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weekwave-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not registered_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for the duration of a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def written(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` as compressed Parquet in shared storage so downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
