"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from citeloom.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOOKUP_BYTES_SETTING = "spark.citeloom.lookupBroadcastBytes"
DEFAULT_LOOKUP_BYTES = 32 * 1024 * 1024
_HASH_ENTRY_BYTES = 48

# Paths of the tables materialized by this process. Only these can be released.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_paths: ContextVar[list[str]] = ContextVar("made_in_step")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that goes
    away with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="citeloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, folders_by: str | None = None, batch_bytes: int | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory and read it back.

    This truncates the lineage. Downstream steps benefit from column pruning, Spark knows the actual size
    when choosing a join strategy, and losing an executor repeats neither expensive work nor remote calls.
    ``folders_by`` partitions the table by that column to enable partition pruning. For very large rows,
    ``batch_bytes`` limits the row group size, and therefore how much a task reads at once.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "table")
    options = {"parquet.block.size": batch_bytes} if batch_bytes else {}
    df.write.options(**options).parquet(path, partitionBy=folders_by)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _step_paths.get([]).append(path)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        df, rows_written=F.count(F.lit(1))
    )
    return materialized_df, metrics["rows_written"]


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if it is small enough.

    Its in-memory size is estimated during the write. If it is within ``spark.citeloom.lookupBroadcastBytes``,
    the table is marked for broadcast to avoid shuffling the other side. Otherwise no hint is added.
    """
    return materialize_with_broadcast_flag(df)[0]


def materialize_with_broadcast_flag(df: DataFrame) -> tuple[DataFrame, bool]:
    """Like :func:`materialize_lookup`, but also return whether the table is marked for broadcast."""
    row_bytes = F.lit(_HASH_ENTRY_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    if (metrics["size"] or 0) > int(
        df.sparkSession.conf.get(LOOKUP_BYTES_SETTING, str(DEFAULT_LOOKUP_BYTES))
    ):
        return materialized_df, False
    broadcast_df = F.broadcast(materialized_df)
    _materialized_paths[broadcast_df] = _materialized_paths.pop(materialized_df)
    return broadcast_df, True


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def frees_intermediates(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to delete its intermediate tables on return. The step must return a materialized table."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        created_paths: list[str] = []
        token = _step_paths.set(created_paths)
        try:
            result = step(*args, **kwargs)
        finally:
            _step_paths.reset(token)
        for path in set(created_paths) - {_materialized_paths[result]}:
            filesystem.remove(result.sparkSession, path)
        _step_paths.get([]).append(_materialized_paths[result])
        return result

    return wrapper
