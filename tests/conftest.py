import itertools
import os
from pathlib import Path

import pytest

from tests.messy_tables import write_messy_tables
from weekwave.operators import partitioning
from weekwave.session import get_session
from weekwave.sources import file_system, stored_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The next three settings reduce planning and compilation overhead, which dominates hundreds of tiny jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("messy")
    write_messy_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["data_dir", "messy_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` to 1,000 so a few thousand rows are treated as a large table."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000, raising=False)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Fail the n-th subsequent table commit once its files are written, before or after the commit marker is created."""

    def inject_failure(n, takes_effect):
        commit_counter = itertools.count(1)

        def create_marker(spark, path, content):
            should_fail = next(commit_counter) == n
            if takes_effect or not should_fail:
                file_system.create_marker(spark, path, content)
            if should_fail:
                raise RuntimeError("planned stop")

        monkeypatch.setattr(stored_table, "create_marker", create_marker)

    return inject_failure
