"""Batch processing utilities: Arrow batches for Python functions and sequential waves for long-running jobs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.session import get_parallelism
from citeloom.workspace import materialize, materialize_with_count, release

_MAX_BATCH_ROWS = 1024
_MAX_BATCH_BYTES = 32 * 1024 * 1024

# Repartitions a wave's rows across at most the given number of tasks.
Partitioner = Callable[[DataFrame, int], DataFrame]


def map_partition_rows(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
    batch_rows: int = _MAX_BATCH_ROWS,
) -> DataFrame:
    """Stream each partition's rows through ``partition_fn``, which yields tuples matching ``schema``.

    Each output batch is flushed as soon as it reaches the row or byte limit, which bounds memory use in tasks
    that produce large documents.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in partition_fn(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(result)
            buffer_bytes += sum(
                len(value) for value in result if isinstance(value, (bytes, str))
            )
            if len(buffer) >= batch_rows or buffer_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(process_partition, output_schema)


@dataclass(frozen=True)
class Pace:
    """Settings for splitting service requests into waves. A job commits one wave at a time, so an interruption may lose one.

    Attributes:
        connections: The maximum number of tasks per wave. Defaults to enough to keep every core busy.
        task_rows: The number of requests per task.
        min_waves: The minimum number of waves, provided there are at least that many requests.
        max_waves: Caps the wave count by enlarging waves, for services with a high per-wave cost. Ignored if ``connections`` is set.
    """

    connections: int | None = None
    task_rows: int = 50
    min_waves: int = 1
    max_waves: int | None = None

    def waves(
        self, rows: DataFrame, partitioner: Partitioner | None = None
    ) -> Iterator[DataFrame]:
        """Materialize ``rows`` once and yield waves with one partition per task. Consume each before requesting the next."""
        materialized_df, row_count = materialize_with_count(rows)
        try:
            yield from self.deal(materialized_df, row_count, partitioner)
        finally:
            release(materialized_df)

    def deal(
        self, rows: DataFrame, row_count: int, partitioner: Partitioner | None = None
    ) -> Iterator[DataFrame]:
        """Like :meth:`waves`, but with a known ``row_count``, which avoids materializing the rows just to count them."""
        tasks = max(
            math.ceil(row_count / self.task_rows),
            min(row_count, (self.connections or 1) * self.min_waves),
        )
        default_tasks_per_wave = max(
            get_parallelism(rows.sparkSession),
            math.ceil(tasks / self.max_waves) if self.max_waves else 1,
        )
        tasks_per_wave = min(
            self.connections or default_tasks_per_wave, max(1, tasks // self.min_waves)
        )
        return _partition_into_waves(
            rows, tasks, tasks_per_wave, partitioner or _repartition_round_robin
        )


def _repartition_round_robin(rows: DataFrame, tasks: int) -> DataFrame:
    return rows.repartition(tasks)


def _partition_into_waves(
    rows: DataFrame, tasks: int, width: int, partitioner: Partitioner
) -> Iterator[DataFrame]:
    if tasks > width:
        assigned_df = rows.repartition(tasks).withColumn(
            "wave", F.floor(F.spark_partition_id() / width)
        )
        for wave_df in materialize_waves(assigned_df, math.ceil(tasks / width)):
            yield partitioner(wave_df, width)
    elif tasks:
        yield partitioner(rows, tasks)


def materialize_waves(rows: DataFrame, num_waves: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``wave``, starting at 0. Rows are first staged by wave, so each wave reads only its own data."""
    staged_df = materialize(rows, folders_by="wave")
    try:
        for wave_index in range(num_waves):
            yield staged_df.where(F.col("wave") == wave_index).drop("wave")
    finally:
        release(staged_df)


def split_by_key(rows: DataFrame, key: str, num_buckets: int) -> list[DataFrame]:
    """Hash-partition rows into ``num_buckets`` DataFrames of roughly equal size, with each key in exactly one."""
    if num_buckets <= 1:
        return [rows]
    return [
        rows.where(F.pmod(F.xxhash64(key), F.lit(num_buckets)) == bucket)
        for bucket in range(num_buckets)
    ]


def format_error(error: BaseException) -> str:
    """Format an exception as a string for an error column."""
    return f"{type(error).__name__}: {error}".encode(errors="replace").decode()
