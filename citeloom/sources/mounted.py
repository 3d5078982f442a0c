"""Write text output with many partitions to a mounted directory, directly from Spark tasks.

On a mounted disk, Hadoop sets permissions on every file and directory it creates, forking a process each time
unless its native library is available. The commit then moves them one at a time. For small groups this overhead
far exceeds the cost of the rows. Here Spark formats, partitions and sorts the lines, and each task writes its own.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.batches import map_partition_rows
from citeloom.session import get_parallelism

GROUP_COLUMN = "_group"
IN_PROGRESS_PREFIX = ".unfinished-"

# Value encoding for Hive-style partition directories. ``%`` and ``/`` are already escaped in the group key.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#'*:=?\\{\[\]^]""")


def group_key(per: Sequence[str]) -> Column:
    """Build a non-null string key from the ``per`` columns."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in per]
    for character, escaped in (("%", "%25"), ("/", "%2F")):
        values = [
            F.replace(value, F.lit(character), F.lit(escaped)) for value in values
        ]
    return F.make_valid_utf8(F.concat_ws("/", *values))


def part_file_name(part_number: int, suffix: str) -> str:
    """Return the file name for a zero-based part number."""
    return f"part-{part_number:05d}{suffix}"


def write_lines(
    df: DataFrame,
    line: Column,
    root: str,
    per: Sequence[str],
    suffix: str,
    header: str = "",
) -> None:
    """Write each row's ``line`` to its group's partition directory, overwriting any file of the same name.

    A group's rows must be contiguous. Each group gets one file per Spark partition it spans. Files are
    renamed into place atomically, so task retries are safe.
    """
    lines = df.select(
        group_key(per),
        F.concat(F.coalesce(line, F.lit("")), F.lit("\n")).cast("binary"),
    )
    os.makedirs(root, exist_ok=True)
    write_partition = partial(_write_partition, root, per, suffix, header.encode())
    boundary_files = (
        lines.toDF(GROUP_COLUMN, "line")
        .mapInArrow(write_partition, "folder STRING, number INT")
        .collect()
    )
    for partition_dir, parts in groupby(sorted(boundary_files), itemgetter(0)):
        if first_part := next(parts).number:
            os.replace(
                f"{partition_dir}/{part_file_name(first_part, suffix)}",
                f"{partition_dir}/{part_file_name(0, suffix)}",
            )
    Path(root, "_SUCCESS").touch()


def find_groups_with_existing_files(
    df: DataFrame, root: str, per: Sequence[str], ignored_names: Sequence[str] = ()
) -> DataFrame:
    """Find the groups in ``df`` whose directory contains an entry not in ``ignored_names``.

    Each group's :func:`group_key` is returned in ``GROUP_COLUMN``.
    """

    def filter_groups(groups: Iterator[dict]) -> Iterator[tuple]:
        for group in groups:
            partition_dir = _build_partition_path(root, per, group[GROUP_COLUMN])
            if os.path.isdir(partition_dir) and set(
                os.listdir(partition_dir)
            ).difference(ignored_names):
                yield (group[GROUP_COLUMN],)

    keys = df.select(*per).distinct().select(group_key(per).alias(GROUP_COLUMN))
    return map_partition_rows(
        keys.repartition(get_parallelism(df.sparkSession), GROUP_COLUMN),
        filter_groups,
        f"{GROUP_COLUMN} STRING",
    )


def _write_partition(
    root: str,
    per: Sequence[str],
    suffix: str,
    header: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per group and report the first and last, the only groups that can span Spark partitions."""
    boundary_files: list[dict] = []
    temp_name = f"{IN_PROGRESS_PREFIX}{uuid.uuid4().hex}"
    for key, chunks in groupby(_iter_group_chunks(batches), itemgetter(0)):
        partition_dir = _build_partition_path(root, per, key)
        part_number = 0 if boundary_files else TaskContext.get().partitionId()
        os.makedirs(partition_dir, exist_ok=True)
        with open(f"{partition_dir}/{temp_name}", "wb") as stream:
            stream.write(header)
            stream.writelines(chunk for _, chunk in chunks)
        os.replace(
            f"{partition_dir}/{temp_name}",
            f"{partition_dir}/{part_file_name(part_number, suffix)}",
        )
        boundary_files[1:] = [{"folder": partition_dir, "number": part_number}]
    yield pa.RecordBatch.from_pylist(
        boundary_files, pa.schema({"folder": pa.string(), "number": pa.int32()})
    )


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[GROUP_COLUMN])
        lines = batch["line"]
        grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        yield from zip(
            runs.values.to_pylist(),
            pc.binary_join(grouped, pa.scalar(b"", lines.type)).to_pylist(),
        )


def _build_partition_path(root: str, per: Sequence[str], key: str) -> str:
    values = (
        _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
        )
        for value in key.split("/")
    )
    return "/".join([root, *(f"{name}={value}" for name, value in zip(per, values))])
