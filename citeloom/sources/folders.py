"""Recursive file listing and whole-file reads on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. Both are needed
here: an empty result page ends a harvest, and a title such as "[Review] ..." produces a file name
with a leading underscore. Paths may be local or any URI that ``pyarrow.fs`` supports.
"""

import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.batches import format_error, map_partition_rows
from citeloom.operators.skew import running_total
from citeloom.session import get_parallelism
from citeloom.sources import filesystem
from citeloom.workspace import materialize, materialize_with_metrics, release

TASK_BYTES_SETTING = "spark.citeloom.fileTaskBytes"
DEFAULT_TASK_BYTES = 128 * 1024 * 1024
# Estimated cost of opening a file, in bytes readable in the same time. Also caps the number of small files per task.
_OPEN_COST_BYTES = 16 * 1024

_FILES_SCHEMA = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP"
_LISTING_SCHEMA = (
    "file_path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP"
)
_URI_ROOT = re.compile(r"[a-z][a-z0-9+.-]*://[^/]*")


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to the form used in listings. Paths without a scheme use Spark's default file system."""
    path = path if _URI_ROOT.match(path) else filesystem.qualify_path(spark, path)
    if path.startswith("file:"):
        return os.path.abspath("/" + path.removeprefix("file:").lstrip("/"))
    return path.rstrip("/")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the :func:`to_absolute_path` result for a local or mounted path, or None on any other file system."""
    path = to_absolute_path(spark, path)
    return path if path.startswith("/") else None


def has_more_entries_than(folder: str, threshold: int) -> bool:
    """Return whether a mounted folder has more than ``threshold`` entries at any depth. Stops listing once exceeded."""

    def walk_names(path: str) -> Iterator[str]:
        with os.scandir(path) as children:
            for child in children:
                yield child.name
                if child.is_dir():
                    yield from walk_names(child.path)

    return os.path.isdir(folder) and any(islice(walk_names(folder), threshold, None))


def list_files(
    spark: SparkSession, roots: Sequence[str], max_depth: int | None = None
) -> DataFrame:
    """List the distinct files at or under ``roots``, with ``file_path``, ``size_bytes`` and ``modified_at``.

    Each level of the tree is one job, so the folders of a level are listed in parallel. A mounted folder's entries
    are streamed as they are read, and the stat calls for sizes and modification times are spread across all tasks.
    """
    num_partitions = get_parallelism(spark)
    paths = pa.array([to_absolute_path(spark, root) for root in roots], pa.string())
    pending = spark.createDataFrame(pa.table({"file_path": paths}))
    levels: list[DataFrame] = []
    has_more = True
    while has_more and len(levels) != max_depth:
        listing = map_partition_rows(
            pending.select("file_path").repartition(num_partitions, "file_path"),
            folder_entries,
            _LISTING_SCHEMA,
        )
        level, metrics = materialize_with_metrics(
            listing, folders=F.count_if("is_folder")
        )
        levels.append(level)
        pending = level.filter("is_folder")
        has_more = metrics["folders"] > 0
    file_entries = (
        reduce(DataFrame.union, levels)
        .filter(~F.col("is_folder"))
        .repartition(num_partitions, "file_path")
    )
    files = materialize(
        map_partition_rows(
            file_entries.dropDuplicates(["file_path"]), _stat_files, _FILES_SCHEMA
        )
    )
    release(*levels)
    return files


def read_payloads(files: DataFrame) -> DataFrame:
    """Read files with :func:`open_files`, in partitions balanced by size.

    A task reads at most ``spark.citeloom.fileTaskBytes`` plus one file, regardless of file size skew.
    """
    spark = files.sparkSession
    cost = F.col("size_bytes") + _OPEN_COST_BYTES
    total_cost = files.agg(F.sum(cost)).first()[0] or 1
    max_task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    task_bytes = min(max_task_bytes, math.ceil(total_cost / get_parallelism(spark)))
    cumulative_costs = running_total(
        files.select("file_path", "size_bytes", "modified_at"),
        [],
        ["file_path"],
        cost,
        "so_far",
    )
    partition_id = F.floor((F.col("so_far") - cost) / task_bytes).cast("int")
    return open_files(
        cumulative_costs.repartitionById(
            math.ceil(total_cost / task_bytes), partition_id
        )
    )


def open_files(files: DataFrame) -> DataFrame:
    """Read each listed file into ``file_path``, ``modified_at`` and a binary ``payload``. Supports streaming."""
    file_metadata = files.select("file_path", "modified_at")
    return map_partition_rows(
        file_metadata,
        _read_file_contents,
        "file_path STRING, modified_at TIMESTAMP, payload BINARY",
    )


def export_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``payload`` to its own file ``file_name`` in ``folder``, for tools that cannot read tables.

    Returns every file name with an ``error_text``, which is null on success. Names come from the data, so
    they are validated to prevent path traversal.
    """
    write_partition = partial(
        _write_files, to_absolute_path(files.sparkSession, folder)
    )
    return materialize(
        map_partition_rows(
            files.select("file_name", "payload"),
            write_partition,
            "file_name STRING, error_text STRING",
        )
    )


def _write_files(folder: str, rows: Iterator[dict]) -> Iterator[tuple]:
    file_system, fs_folder = _open(folder, fs.FileSystem.from_uri)
    for row in rows:
        file_name, error_text = row["file_name"], None
        try:
            if {"", ".", ".."} & set(file_name.split("/")):
                raise ValueError("not a path inside the folder")
            file_system.create_dir(f"{fs_folder}/{file_name}".rpartition("/")[0])
            with file_system.open_output_stream(
                f"{fs_folder}/{file_name}", compression=None
            ) as stream:
                stream.write(row["payload"])
        except (OSError, ValueError) as error:
            error_text = format_error(error)
        yield file_name, error_text


def folder_entries(rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield the entries of each ``file_path``, or the file itself. Size and mtime are null if they need an extra stat."""
    get_file_system = cache(fs.FileSystem.from_uri)
    for row in rows:
        path = row["file_path"]
        file_system, fs_path = _open(path, get_file_system)
        info = file_system.get_file_info(fs_path)
        if info.is_file:
            yield path, False, info.size, info.mtime
        elif info.type == fs.FileType.Directory and isinstance(
            file_system, fs.LocalFileSystem
        ):
            with os.scandir(fs_path) as children:
                yield from (
                    (
                        f"{path.rstrip('/')}/{child.name}",
                        not child.is_file(),
                        None,
                        None,
                    )
                    for child in children
                )
        elif info.type == fs.FileType.Directory:
            for child in file_system.get_file_info(fs.FileSelector(fs_path)):
                yield f"{path.rstrip('/')}/{child.base_name}", not child.is_file, child.size, child.mtime


def _stat_files(rows: Iterator[dict]) -> Iterator[tuple]:
    local_fs = fs.LocalFileSystem()
    for row in rows:
        if row["size_bytes"] is not None:
            yield row["file_path"], row["size_bytes"], row["modified_at"]
        elif (info := local_fs.get_file_info(row["file_path"])).is_file:
            yield row["file_path"], info.size, info.mtime


def _read_file_contents(rows: Iterator[dict]) -> Iterator[tuple]:
    get_file_system = cache(fs.FileSystem.from_uri)
    for row in rows:
        file_system, fs_path = _open(row["file_path"], get_file_system)
        with file_system.open_input_stream(fs_path, compression=None) as stream:
            yield row["file_path"], row["modified_at"], stream.read()


def _open(
    path: str, get_file_system: Callable[[str], tuple[fs.FileSystem, str]]
) -> tuple[fs.FileSystem, str]:
    root_match = _URI_ROOT.match(path)
    if not root_match:
        return fs.LocalFileSystem(), path
    file_system, fs_root = get_file_system(
        f"{root_match.group()}/".replace("s3a://", "s3://")
    )
    return file_system, fs_root.rstrip("/") + path[root_match.end() :]
