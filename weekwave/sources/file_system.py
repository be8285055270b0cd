"""File system operations missing from Spark's readers and writers, for any Hadoop-compatible storage."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def count_rows_per_folder(spark: SparkSession, pattern: str) -> Counter[str]:
    """Read row counts from the Parquet footers in directories matching a glob pattern, summed by directory name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{pattern}/*.parquet")
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_input_file = parquet.hadoop.util.HadoopInputFile.fromStatus
    open_reader = parquet.hadoop.ParquetFileReader.open
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
    row_counts = Counter()
    for status in file_system.globStatus(hadoop_path):
        with closing(
            open_reader(to_input_file(status, hadoop_conf), options)
        ) as reader:
            row_counts[
                status.getPath().getParent().getName()
            ] += reader.getRecordCount()
    return row_counts


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield an unused output path whose contents replace ``folder/name`` when the block exits successfully.

    Nothing is deleted. Existing output stays in place until the new output is fully staged in ``_drafts/``, and is
    then archived in ``_earlier/``. Neither a failed write nor an incorrect ``folder`` causes data loss.
    """
    path = f"{folder}/{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        yield path
        return
    versioned_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_drafts/{versioned_name}"
    yield staging_path
    _move(spark, path, f"{folder}/_earlier/{versioned_name}")
    _move(spark, staging_path, path)


def create_marker(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small marker file, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(staging_path, False)) as stream:
        stream.write(content.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
