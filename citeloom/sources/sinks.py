"""Writers for the output files consumed by users and downstream stages.

Per-run and per-mode outputs are partition directories such as ``run_id=7/file=broad.csv``. A small group
is written as one part file. A large group is written in parallel as several, with file names preserving
the sort order. A rerun overwrites only the groups present in its input.
"""

import csv
import uuid
from collections.abc import Sequence
from io import StringIO

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.operators.skew import repartition_in_order
from citeloom.session import get_parallelism
from citeloom.sources import filesystem, mounted
from citeloom.sources.folders import mounted_path
from citeloom.workspace import materialize_lookup, release

# Use RFC 4180 quoting without trimming whitespace, so that every value round-trips unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Write null fields and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# On a local disk, Hadoop would write a checksum file next to each output and fail to read that output
# after a manual edit. Other file systems are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_OUTPUT_FILE_GLOB = (
    "{part-*,_replaced-*,_version-*,_SUCCESS,_temporary,.spark-staging-*,.unfinished-*}"
)
_MAX_PARTITION_DEPTH = 2

HIT_COLUMNS = (
    "mode",
    "paperId",
    "title",
    "publicationDate",
    "year",
    "publicationTypes",
    "fieldsOfStudy",
    "influentialCitationCount",
)


def write_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    per: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write ``columns`` as CSV with a header, partitioned by ``per`` and sorted by ``order``."""
    spark = rows.sparkSession
    root = mounted_path(spark, path) if per else None

    def write_with_committer(df: DataFrame) -> None:
        _create_partitioned_writer(df, path, columns, per, order).csv(
            path, header=True, **CSV_OPTIONS
        )

    def write_from_tasks(df: DataFrame) -> None:
        lines = _partition_and_sort(
            df.withColumn("_line", _csv_line(columns)), ["_line"], per, order
        )
        mounted.write_lines(
            lines, F.col("_line"), root, per, ".csv", _csv_header(columns)
        )

    if not root:
        write_with_committer(rows)
    elif not filesystem.exists(spark, path):
        write_from_tasks(rows)
    else:
        # Tasks can overwrite a group's single part file directly. Any other files need Spark's partition overwrite.
        _validate_overwrite_path(spark, path)
        groups_with_extra_files = materialize_lookup(
            mounted.find_groups_with_existing_files(
                rows, root, per, [mounted.part_file_name(0, ".csv")]
            )
        )
        join_condition = mounted.group_key(per) == F.col(mounted.GROUP_COLUMN)
        if not groups_with_extra_files.isEmpty():
            write_with_committer(
                rows.join(groups_with_extra_files, join_condition, "left_semi")
            )
        write_from_tasks(
            rows.join(groups_with_extra_files, join_condition, "left_anti")
        )
        release(groups_with_extra_files)


def write_json(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    per: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write ``columns`` as JSON Lines, partitioned by ``per`` and sorted by ``order``."""
    _create_partitioned_writer(rows, path, columns, per, order).json(
        path, **JSON_OPTIONS
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    per: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write ``columns`` as Parquet, partitioned by ``per`` and sorted by ``order``."""
    _create_partitioned_writer(rows, path, columns, per, order).parquet(path)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append writer for incremental loads that commits each task's file as soon as the task finishes.

    An interrupted job keeps the output of completed tasks and leaves none pending for a later write to duplicate.
    """
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )


def append_json_lines(rows: DataFrame, path: str, file_prefix: str = "part") -> None:
    """Append rows to a JSON Lines log as new files."""
    create_append_writer(rows).option("mapreduce.output.basename", file_prefix).json(
        path, **JSON_OPTIONS
    )


class GroupFileWriter:
    """Writes named files per group, such as ``run_id=7/file=broad.csv``, overwriting each group as a whole.

    Creating the writer clears all previous output for ``groups``, including files that this run will not write.
    If ``per`` is empty, the whole directory is one group. The ``file`` column holds each row's target file name.
    """

    def __init__(self, path: str, groups: DataFrame, per: Sequence[str]) -> None:
        self.path = path
        self.layout = [*per, "file"]
        self._root = mounted_path(groups.sparkSession, path)
        if filesystem.exists(groups.sparkSession, path):
            markers = groups.select(*per, F.lit("replaced").alias("note")).distinct()
            if self._root and per:
                existing_groups = mounted.find_groups_with_existing_files(
                    groups, self._root, per
                )
                markers = markers.join(
                    existing_groups,
                    mounted.group_key(per) == F.col(mounted.GROUP_COLUMN),
                    "left_semi",
                )
            _create_partitioned_writer(markers, path, ["note"], per, ()).option(
                "mapreduce.output.basename", "_replaced"
            ).text(path)

    def add_json(self, rows: DataFrame, columns: Sequence[str]) -> None:
        """Write ``columns`` as JSON Lines."""
        rows = _partition_and_sort(rows, columns, self.layout, ())
        if self._root:
            self._add_by_tasks(
                rows, F.to_json(F.struct(*columns), JSON_OPTIONS), "json"
            )
        else:
            self._writer(rows).json(self.path, **JSON_OPTIONS)

    def add_lines(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Write the ``line`` column as plain text."""
        rows = _partition_and_sort(rows, ["line"], self.layout, order)
        if self._root:
            self._add_by_tasks(rows, F.col("line"), "txt")
        else:
            self._writer(rows).text(self.path)

    def add_hit_tables(
        self, hits: DataFrame, order: Sequence[str], empty_groups: DataFrame
    ) -> None:
        """Write ``HIT_COLUMNS`` to ``broad.csv`` or ``precise.csv``, with header-only files for ``empty_groups``."""
        file_name = mode_file_name(F.coalesce("mode", F.lit("hits")), "%s.csv")
        rows = _partition_and_sort(
            hits.withColumn("file", file_name), HIT_COLUMNS, self.layout, order
        )
        if self._root:
            self._add_by_tasks(
                rows, _csv_line(HIT_COLUMNS), "csv", _csv_header(HIT_COLUMNS)
            )
        else:
            self._writer(rows).csv(self.path, header=True, **CSV_OPTIONS)
        self.add_lines(
            empty_groups.withColumns(
                {"file": file_name, "line": F.lit(",".join(HIT_COLUMNS))}
            )
        )

    def _add_by_tasks(
        self, rows: DataFrame, line: Column, extension: str, header: str = ""
    ) -> None:
        mounted.write_lines(
            rows, line, self._root, self.layout, f"-{uuid.uuid4()}.{extension}", header
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.mode("append")
            .options(**NO_CHECKSUM_OPTIONS)
            .partitionBy(*self.layout)
        )


def append_log_line(spark: SparkSession, path: str, line: str) -> None:
    """Append one line to a text log as a new file."""
    spark.range(1, numPartitions=1).select(F.lit(line)).write.mode("append").text(path)


def write_failures(failures: DataFrame, folder: str) -> None:
    """Overwrite the summary and ID list of failed downloads, even if ``failures`` is empty."""
    write_csv(failures, f"{folder}/failures_summary.csv", ["paperId", "url", "reason"])
    single_line_id = F.regexp_replace("paperId", r"\R", " ")
    ids_path = f"{folder}/failures_ids.txt"
    create_overwrite_writer(failures.select(single_line_id), ids_path).text(ids_path)


def mode_file_name(mode: Column, template: str) -> Column:
    """Build a file name by substituting the lowercase search mode for ``%s`` in ``template``."""
    return F.format_string(template, F.lower(mode))


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite writer after validating that ``path`` contains only previous output.

    Raises:
        InputError: If ``path`` is or contains something that Spark did not write.
    """
    _validate_overwrite_path(rows.sparkSession, path)
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **NO_CHECKSUM_OPTIONS
    )


def _validate_overwrite_path(spark: SparkSession, path: str) -> None:
    if not filesystem.contains_only(
        spark, path, _OUTPUT_FILE_GLOB, "*=*", _MAX_PARTITION_DEPTH
    ):
        raise InputError(
            f"{path} holds something that is not an earlier output. It was left untouched."
        )


def _csv_line(columns: Sequence[str]) -> Column:
    return F.to_csv(F.struct(*columns), CSV_OPTIONS)


def _csv_header(columns: Sequence[str]) -> str:
    buffer = StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def _create_partitioned_writer(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    per: Sequence[str],
    order: Sequence[str],
) -> DataFrameWriter:
    writer = create_overwrite_writer(
        _partition_and_sort(rows, columns, per, order), path
    )
    return (
        writer.partitionBy(*per).option("partitionOverwriteMode", "dynamic")
        if per
        else writer
    )


def _partition_and_sort(
    rows: DataFrame, columns: Sequence[str], per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sort_columns = [*per, *order]
    # Sizing partitions by bytes alone would leave one task writing thousands of tiny groups sequentially.
    num_partitions = get_parallelism(rows.sparkSession)
    if per and order:
        rows = repartition_in_order(rows, num_partitions, sort_columns)
    elif per:
        rows = rows.repartition(num_partitions, *per)
    elif order:
        rows = rows.repartitionByRange(*sort_columns)
    return (rows.sortWithinPartitions(*sort_columns) if sort_columns else rows).select(
        *per, *columns
    )
