"""Incremental ingestion of harvest result pages while a collector is still writing them."""

import time
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.tables import load_table, table_path
from citeloom.streaming.feeds import backfill
from citeloom.streaming.pages import ingest_hits, track_harvests, watch_page_files

MIN_FILE_AGE_SECONDS = 5.0


class IngestionResult(NamedTuple):
    """Hits from all pages ingested so far, and one progress row per harvest computed from the same pages."""

    hits: DataFrame
    progress: DataFrame


def ingest_new_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    min_age_seconds: float = MIN_FILE_AGE_SECONDS,
) -> IngestionResult:
    """Ingest the pages that have landed since the last call into ``hits`` and ``progress`` in ``output_dir``.

    A page file is ingested only after it has been unmodified for ``min_age_seconds``, so a partially written
    file is not mistaken for a failed last page of its pagination chain. Both tables use the same file listing,
    and each catches up after an interruption.
    """
    path = table_path(spark, data_dir, "search_pages")
    ingested_dir = f"{output_dir}/taken"
    if path and not path.endswith(".parquet"):
        pages = watch_page_files(spark, path, ingested_dir, min_age_seconds)
    else:
        pages = backfill(
            load_table(spark, data_dir, "search_pages"),
            ingested_dir,
            ["run_id", "file_name"],
        )
    return IngestionResult(
        ingest_hits(pages, f"{output_dir}/hits"),
        track_harvests(pages, f"{output_dir}/progress"),
    )


def poll_new_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    interval_seconds: float,
    min_age_seconds: float = MIN_FILE_AGE_SECONDS,
) -> Iterator[IngestionResult]:
    """Call :func:`ingest_new_pages` indefinitely, at most once every ``interval_seconds``.

    Consume each result before requesting the next.
    """
    while True:
        next_start = time.monotonic() + interval_seconds
        yield ingest_new_pages(spark, data_dir, output_dir, min_age_seconds)
        time.sleep(max(0, next_start - time.monotonic()))
