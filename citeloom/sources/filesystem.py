"""Path operations that Spark's readers do not provide, for any Hadoop file system."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with the scheme and root that Spark would resolve it against."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder, fetched from the JVM as one string. A missing folder is treated as empty."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = _get_hadoop_fs_package(spark).FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return (
        f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:]
        if joined_paths
        else []
    )


def count_children(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count a folder's entries that match a glob, or return 0 if it does not exist. The listing stays in the JVM."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0
    return len(
        file_system.listStatus(
            hadoop_path, _get_hadoop_fs_package(spark).GlobFilter(pattern)
        )
    )


def contains_only(
    spark: SparkSession, path: str, file_glob: str, folder_glob: str, max_depth: int
) -> bool:
    """Return whether every entry at ``path`` matches ``file_glob`` or ``folder_glob``, recursing into the latter.

    Matching folders may be nested up to ``max_depth`` levels. Every entry is checked, and the listing stays in the JVM.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    hadoop = _get_hadoop_fs_package(spark)
    level_paths = spark.sparkContext._gateway.new_array(hadoop.Path, 1)
    level_paths[0] = hadoop_path
    for _ in range(max_depth + 1):
        unmatched_count = len(file_system.listStatus(level_paths)) - len(
            file_system.listStatus(level_paths, hadoop.GlobFilter(file_glob))
        )
        level_paths = hadoop.FileUtil.stat2Paths(
            file_system.listStatus(level_paths, hadoop.GlobFilter(folder_glob))
        )
        if unmatched_count != len(level_paths) or not unmatched_count:
            return not unmatched_count
    return False


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file at or under ``path`` is added, removed or rewritten."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if (status := file_system.getFileStatus(hadoop_path)).isFile():
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    checksum = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    # Spark's listing skips empty and hidden files, which the content summary includes.
    summary = file_system.getContentSummary(hadoop_path)
    return f"{checksum} {summary.getFileCount()} {summary.getLength()}"


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder created by the caller. The destination must not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _get_hadoop_fs_package(spark).Path(new_path)
    ):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder created by the caller."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_package(spark).Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
