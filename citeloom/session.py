"""Spark session creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that Spark's default factor of five can miss skewed partitions.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Limit off-heap memory use: the JVM and Python hold several copies of each Arrow batch of text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming deduplication keeps more keys in state than fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TASKS_PER_CORE = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults the operators rely on, without overriding the caller's settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("citeloom").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages with a high per-row cost, which Spark cannot estimate from data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
