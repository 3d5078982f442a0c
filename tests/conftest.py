"""Shared Spark session and test data fixtures."""

import os
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from citeloom.operators.search import BROADCAST_BYTES_SETTING
from citeloom.operators.skew.blocks import BLOCK_ROWS_SETTING
from citeloom.session import build_session
from tests import odd_rows
from tests.support import get_data_folder, settings, write_tables

# Pickle by value because fetchers and converters defined in the tests run on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Force small tables through the code paths intended for large tables.
LARGE_SCALE_SETTINGS = {
    BLOCK_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# The test tables are small, so full JIT optimization would cost more time than it saves.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every file and directory it creates.
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def without_partitioned_commits(monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("Groups are committed one by one."),
    )


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request):
    """Return the sample data directory, or the edge-case data directory with large-scale settings applied."""
    if request.param == "supplied":
        return get_data_folder("sf0.01")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("odd_folder")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a runner that starts a check for all selected tests in the module and waits for the caller's result.

    The checks run concurrently because queries on tiny tables are dominated by single-threaded planning.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}

    def run_check(check, **test_params):
        if not futures:
            futures.update(
                {
                    frozenset(params.items()): pool.submit(check, **params)
                    for params in selected_params
                }
            )
        return futures[frozenset(test_params.items())].result()

    yield run_check
    pool.shutdown(cancel_futures=True)
