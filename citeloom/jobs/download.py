"""Download stage: fetch the PDFs in a manifest, store them, and write an attempt log and a failure report."""

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.functions.documents import size_bytes
from citeloom.operators import fetching
from citeloom.operators.batches import split_by_key
from citeloom.operators.manifest import (
    build_download_tasks,
    filled_names,
    validate_rows,
)
from citeloom.operators.skew import attach
from citeloom.sources import filesystem, sinks
from citeloom.sources.files import scan_manifest
from citeloom.sources.growing import AppendOnlyTable
from citeloom.workspace import materialize, materialize_lookup, release

_PDF_STORE_SCHEMA = (
    "file_name STRING, paper_id STRING, size_bytes BIGINT, payload BINARY"
)


class PdfStore:
    """Store of downloaded documents and their paper ids, keyed by file name.

    Args:
        spark: The Spark session.
        path: The store's directory.
        existing: External files that are treated as stored without being copied.
    """

    def __init__(
        self, spark: SparkSession, path: str, existing: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self._files = AppendOnlyTable(spark, path, _PDF_STORE_SCHEMA)
        self._waves = AppendOnlyTable(spark, path, fetching.PERSISTED_SCHEMA)
        self._existing = existing

    def adopt(self, files: DataFrame) -> None:
        """Import files from a download directory, skipping names that are already stored. Idempotent."""
        if self._own_files().isEmpty():
            self._files.append(self._as_stored(files))
            return
        missing = materialize_lookup(
            files.select("file_name").join(self._own_files(), "file_name", "left_anti")
        )
        if not missing.isEmpty():
            self._files.append(
                self._as_stored(files).join(missing, "file_name", "left_semi")
            )
        release(missing)

    def add(self, fetched: DataFrame) -> DataFrame:
        """Append fetched files in a single commit and return the persisted rows.

        Extra columns and rows with a null ``size_bytes`` are persisted for the caller but are not part of the store.
        """
        return self._waves.append(
            fetched.withColumn("wave_id", F.lit(uuid.uuid4().hex))
        )

    def attempts(self) -> DataFrame:
        """Return the download attempts that were committed with the files."""
        return fetching.get_persisted_attempts(self._waves.read())

    def filled_names(self) -> DataFrame:
        """Return the file names that do not need to be downloaded."""
        return filled_names(self._entries())

    def read(self) -> DataFrame:
        """Return one row per file without shuffling payloads. A fetched file supersedes an empty one."""
        entries = self._entries()
        empty_files = entries.filter("size_bytes = 0").join(
            self.filled_names(), "file_name", "left_anti"
        )
        return entries.filter("size_bytes > 0").unionByName(empty_files)

    def _own_files(self) -> DataFrame:
        return self._files.read().filter(F.col("size_bytes").isNotNull())

    def _entries(self) -> DataFrame:
        stored_files = self._own_files()
        return (
            stored_files
            if self._existing is None
            else stored_files.unionByName(self._as_stored(self._existing))
        )

    @staticmethod
    def _as_stored(files: DataFrame) -> DataFrame:
        null_paper_id = F.lit(None).cast("string").alias("paper_id")
        return files.select(
            "file_name",
            null_paper_id,
            size_bytes(F.col("payload")).alias("size_bytes"),
            "payload",
        )


class DownloadResult(NamedTuple):
    """Result of a download run: one outcome per manifest row, plus the individual attempts."""

    outcomes: DataFrame
    attempts: DataFrame


def check_manifest(manifest: DataFrame) -> DataFrame:
    """Validate the manifest and return its rows with a ``verdict`` column.

    Raises:
        InputError: If no row has both a paper id and a URL.
    """
    validated = validate_rows(manifest)
    if validated.filter(F.col("verdict") != "dropped").isEmpty():
        raise InputError("The manifest has no row with both a paper id and a URL.")
    return validated


def run_downloads(
    manifest: DataFrame | str,
    store: PdfStore,
    report_dir: str,
    network: fetching.AnyNetwork,
    instalments: int = 1,
) -> DownloadResult:
    """Download the manifest's files that are missing from the store and report an outcome for every row.

    ``manifest`` is a DataFrame or the path of a CSV or Parquet file. Appends to ``attempts`` in
    ``report_dir`` and overwrites the failure report there. Rerun to resume after an interruption: stored
    files are skipped and failed rows are retried.
    """
    validated = check_manifest(
        scan_manifest(store.spark, manifest) if isinstance(manifest, str) else manifest
    )
    batch_results = download_in_batches(
        build_download_tasks(validated), store, report_dir, network, instalments
    )
    outcomes, attempts = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*batch_results)
    )
    outcomes = fetching.with_rejected_rows(outcomes, validated)
    sinks.write_failures(fetching.collect_failures(outcomes), report_dir)
    return DownloadResult(outcomes, attempts)


def download_in_batches(
    tasks: DataFrame,
    store: PdfStore,
    report_dir: str,
    network: fetching.AnyNetwork,
    instalments: int,
) -> Iterator[DownloadResult]:
    """Run the download tasks in batches, persisting and logging each wave of requests before the next.

    An interruption loses at most one wave. Attempts are committed together with their files, and any that
    an interrupted run did not log are backfilled first.
    """
    log_path = f"{report_dir}/attempts"

    def log_attempts(attempts: DataFrame) -> None:
        sinks.create_append_writer(fetching.attempt_log(attempts)).parquet(log_path)

    def persist_wave(wave: DataFrame) -> DataFrame:
        stored = store.add(wave)
        log_attempts(fetching.get_persisted_attempts(stored))
        return stored

    unlogged = store.attempts()
    if filesystem.exists(store.spark, log_path):
        logged = store.spark.read.schema(
            "wave_id STRING, row_idx BIGINT, fetcher INT, attempt INT"
        ).parquet(log_path)
        unlogged = unlogged.join(logged, logged.columns, "left_anti")
    if not unlogged.isEmpty():
        log_attempts(unlogged)
    for batch in split_by_key(tasks, "file_name", instalments):
        attempts = network.fetch(
            attach(batch, store.filled_names(), ["file_name"], "left_anti"),
            persist_wave,
        )
        yield DownloadResult(
            materialize(fetching.resolve_task_outcomes(batch, attempts)),
            fetching.attempt_log(attempts),
        )
