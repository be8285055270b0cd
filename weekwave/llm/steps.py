"""Checkpointing for multi-step searches whose total shuffle volume is several times their input size."""

from pyspark.sql import DataFrame

from weekwave.workspace import checkpoint_dataframe


def finish_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    If cleanup were left to garbage collection, a job with many steps would accumulate shuffle files on executor disks.
    """
    step_df = df.select("*")
    checkpointed_df = checkpoint_dataframe(step_df)
    step_df.rdd.cleanShuffleDependencies()
    return checkpointed_df
