"""PDF to TEI XML conversion with a pluggable converter."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.documents import (
    content_digest,
    is_pdf,
    size_bytes,
    replace_suffix,
)
from citeloom.operators.batches import Pace, format_error, map_partition_rows
from citeloom.operators.lookups import HTTP_OK
from citeloom.operators.skew import attach, first_per_group
from citeloom.workspace import materialize_lookup, release

# Takes a batch of PDF payloads and returns the TEI or the exception for each one.
BatchCall = Callable[[Sequence[bytes]], Sequence[bytes | Exception]]

# Takes deduplicated PDFs (``file_name``, ``sha256``, ``payload``) and their count. Yields waves in which each row has
# its TEI as ``payload`` or an ``error_text``. Conversion is lazy and runs when the wave is written.
Converter = Callable[[DataFrame, int], Iterator[DataFrame]]

BATCH_SIZE = 100
HTTP_BUSY = 503

_PDF_KEY_COLUMNS = ["file_name", "sha256"]


def tei_path(file_name: Column) -> Column:
    """Return the TEI output path for a PDF."""
    return replace_suffix(file_name, ".tei.xml")


def remote_converter(
    batch_call: BatchCall, batch_size: int = BATCH_SIZE, connections: int | None = None
) -> Converter:
    """Build a converter that runs ``batch_call`` on executors, one batch per task and up to ``connections`` at once."""
    convert_partition = partial(_convert_in_batches, batch_call, batch_size)
    wave_config = Pace(connections, batch_size)

    def convert(pdfs: DataFrame, count: int) -> Iterator[DataFrame]:
        for wave in wave_config.deal(pdfs, count):
            yield map_partition_rows(
                wave,
                convert_partition,
                "file_name STRING, sha256 STRING, payload BINARY, error_text STRING",
            )

    return convert


def recorded_converter(responses: DataFrame, max_attempts: int = 8) -> Converter:
    """Build a converter that replays a log, using the first non-null, non-busy status within ``max_attempts``."""
    status = F.col("http_status")
    payload = F.col("payload")
    is_final = status.isNotNull() & (status != HTTP_BUSY)
    error = (
        F.when(status.isNull(), F.coalesce("error_text", F.lit("no answer")))
        .when(status != HTTP_OK, F.concat(F.lit("HTTP "), status))
        .when(F.coalesce(size_bytes(payload), F.lit(0)) == 0, "empty conversion")
    )

    def convert(pdfs: DataFrame, _count: int) -> Iterator[DataFrame]:
        attempts = responses.filter(
            F.col("attempt").between(1, max_attempts)
        ).withColumnRenamed("pdf_sha256", "sha256")
        attempt_order = [
            F.when(is_final, F.col("attempt")).asc_nulls_last(),
            F.desc("attempt"),
        ]
        results = pdfs.select(*_PDF_KEY_COLUMNS).join(
            first_per_group(attempts, ["sha256"], attempt_order), "sha256", "left"
        )
        yield results.select(
            *_PDF_KEY_COLUMNS,
            F.when(error.isNull(), payload).alias("payload"),
            error.alias("error_text"),
        )

    return convert


def inspect_files(pdfs: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its content ``sha256`` and any ``defect`` that excludes it from conversion."""
    payload = F.col("payload")
    defect = F.when(size_bytes(payload) == 0, "empty file").when(
        ~is_pdf(payload), "not a PDF"
    )
    return pdfs.select(
        "file_name", content_digest(payload).alias("sha256"), defect.alias("defect")
    )


def convert_distinct(
    pdfs: DataFrame, pending: DataFrame, converter: Converter
) -> Iterator[DataFrame]:
    """Yield waves that convert each distinct ``sha256`` in ``pending``, under its first file name in sort order.

    Conversion takes seconds per document, so identical files are sent only once. Deduplication uses the digests
    to avoid shuffling payloads.
    """
    distinct_files = materialize_lookup(
        pending.groupBy("sha256").agg(F.min("file_name").alias("file_name"))
    )
    yield from converter(
        pdfs.select("file_name", "payload").join(distinct_files, "file_name"),
        distinct_files.count(),
    )
    release(distinct_files)


def reuse_conversions(pending: DataFrame, converted: DataFrame) -> Iterator[DataFrame]:
    """Yield at most one wave that copies TEI from ``converted`` files to ``pending`` files with the same ``sha256``."""
    matches = converted.select(*_PDF_KEY_COLUMNS).join(
        pending.select("sha256").distinct(), "sha256", "left_semi"
    )
    source_files = materialize_lookup(
        matches.groupBy("sha256").agg(F.min("file_name").alias("file_name"))
    )
    if not source_files.isEmpty():
        source_payloads = converted.join(
            source_files, _PDF_KEY_COLUMNS, "left_semi"
        ).select("sha256", "payload")
        copies = attach(
            pending.select(*_PDF_KEY_COLUMNS), source_payloads, ["sha256"], "inner"
        )
        yield copies.withColumn("error_text", F.lit(None).cast("string"))
    release(source_files)


def _convert_in_batches(
    converter: BatchCall, batch_size: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    while batch := list(islice(rows, batch_size)):
        for row, result in zip(
            batch, _convert_with_bisection(converter, [row["payload"] for row in batch])
        ):
            if isinstance(result, Exception):
                yield row["file_name"], row["sha256"], None, format_error(result)
            else:
                yield row["file_name"], row["sha256"], result or None, (
                    None if result else "empty conversion"
                )


def _convert_with_bisection(
    converter: BatchCall, pdfs: Sequence[bytes]
) -> list[bytes | Exception]:
    """Convert a batch. If the whole call fails, bisect and retry so that one bad PDF does not fail the others."""
    try:
        return [result for _, result in zip(pdfs, converter(pdfs), strict=True)]
    except Exception as error:
        if len(pdfs) == 1:
            return [error]
    mid = len(pdfs) // 2
    return _convert_with_bisection(converter, pdfs[:mid]) + _convert_with_bisection(
        converter, pdfs[mid:]
    )
