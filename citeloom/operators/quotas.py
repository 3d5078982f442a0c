"""Partition downloads by host to enforce per-host connection limits.

Rows are sorted by host and split into equal-sized tasks, which are assigned to waves round-robin.
A host's tasks are contiguous in that order, so they are distributed evenly across the waves.
"""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.documents import url_host
from citeloom.operators.batches import materialize_waves
from citeloom.operators.skew import number_rows, top_per_group
from citeloom.workspace import materialize, release


def select_next_tasks(pending: DataFrame, max_per_file: int) -> DataFrame:
    """Select the first rows per file name until the host changes, adding ``turn`` (row number) and ``host``."""
    candidates = top_per_group(
        pending, ["file_name"], ["row_idx"], max_per_file, "turn"
    ).withColumn("host", url_host(F.col("url")))
    running_window = Window.partitionBy("file_name").orderBy("row_idx")
    is_same_host = F.min("host").over(running_window) == F.max("host").over(
        running_window
    )
    return candidates.withColumn("stays", is_same_host).filter("stays").drop("stays")


def schedule_waves_by_host(
    downloads: DataFrame,
    max_connections: int,
    default_quota: int,
    max_task_rows: int,
    host_quotas: Mapping[str, int],
) -> Iterator[DataFrame]:
    """Split the output of :func:`select_next_tasks` into one or more waves, with one partition per task.

    A wave has at most ``max_connections`` tasks. Its tasks per host are limited by ``host_quotas``, falling back
    to ``default_quota``. A task has at most ``max_task_rows`` rows, plus any remaining rows for its last file
    name, and is sorted by ``file_name`` and ``turn``.
    """
    downloads = materialize(downloads)
    total_rows, max_rows_by_quota = _max_host_rows_by_quota(
        downloads, default_quota, host_quotas
    )
    max_rows_per_connection = max(
        rows / quota
        for quota, rows in [(max_connections, total_rows), *max_rows_by_quota.items()]
    )
    task_size = min(max_task_rows, max(1, math.ceil(max_rows_per_connection)))
    num_tasks = max(1, math.ceil(total_rows / task_size))
    host_task_counts = [
        (quota, min(num_tasks, 1 + math.ceil((rows - 1) / task_size)))
        for quota, rows in max_rows_by_quota.items()
    ]
    num_waves = max(
        math.ceil(task_count / quota)
        for quota, task_count in [(max_connections, num_tasks), *host_task_counts]
    )

    task_no = F.floor((F.col("place") - F.col("turn")) / task_size)
    scheduled = number_rows(
        downloads, [], ["host", "file_name", "turn"], "place"
    ).withColumns(
        {
            "wave": task_no % num_waves,
            "connection": F.floor(task_no / num_waves).cast("int"),
        }
    )
    for wave in materialize_waves(scheduled, num_waves):
        yield wave.repartitionById(
            math.ceil(num_tasks / num_waves), "connection"
        ).sortWithinPartitions("file_name", "turn")
    release(downloads)


def _max_host_rows_by_quota(
    downloads: DataFrame, default_quota: int, host_quotas: Mapping[str, int]
) -> tuple[int, dict[int, int]]:
    """Return the total row count and, for each quota in use, the largest row count among its hosts."""
    quota_map = F.create_map(
        *(
            F.lit(item)
            for host, quota in host_quotas.items()
            for item in (host.lower(), quota)
        )
    )
    quota = F.coalesce(
        quota_map.cast("map<string, int>")[F.col("host")], F.lit(default_quota)
    )
    quota_stats = (
        downloads.groupBy("host")
        .count()
        .groupBy(quota)
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    return sum(rows for _, rows, _ in quota_stats), {
        quota: max_rows for quota, _, max_rows in quota_stats
    }
