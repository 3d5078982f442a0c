"""Convert stage: convert stored PDFs to TEI files."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.documents import (
    base_name,
    is_xml_path,
    size_bytes,
    replace_suffix,
)
from citeloom.operators.batches import split_by_key
from citeloom.operators.conversion import (
    Converter,
    convert_distinct,
    inspect_files,
    reuse_conversions,
    tei_path,
)
from citeloom.operators.skew import attach, first_per_group
from citeloom.sources import sinks
from citeloom.sources.growing import AppendOnlyTable
from citeloom.workspace import materialize, materialize_lookup, release

_RESULT_SCHEMA = (
    "file_name STRING, sha256 STRING, file_path STRING, modified_at TIMESTAMP, "
    "tei_bytes BIGINT, payload BINARY, error_text STRING"
)


class TeiStore:
    """Append-only store of conversion results and each source PDF's ``sha256``, in ``<output_dir>/converted``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._results = AppendOnlyTable(
            spark, f"{output_dir}/converted", _RESULT_SCHEMA
        )

    def add(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Append conversion results per task, including failures, and return the stored rows."""
        metadata_columns = {
            "file_path": tei_path(F.col("file_name")),
            "modified_at": F.current_timestamp(),
            "tei_bytes": size_bytes(F.col("payload")),
        }
        return self._results.append_by_task(
            batch.withColumns(metadata_columns) for batch in batches
        )

    def read(self) -> DataFrame:
        """Return the successfully converted documents, which the parse stage uses as its archive."""
        return (
            self._results.read().filter(F.col("error_text").isNull()).drop("error_text")
        )


def run_conversion(
    pdfs: DataFrame,
    converter: Converter,
    output_dir: str,
    instalments: int = 1,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Convert the PDFs that have no TEI in the :class:`TeiStore` or among the ``existing`` files.

    Returns one row per PDF, with ``status`` converted, skipped or failed. Failures overwrite ``failures.csv``
    and are retried on the next run. Each task's output is persisted on completion, so an interruption loses only
    in-flight tasks. Previously converted content is never resubmitted, regardless of file name. Pending PDFs are
    split into ``instalments`` batches and staged in the shared directory one batch at a time.
    """
    store = TeiStore(pdfs.sparkSession, output_dir)
    already_converted = materialize_lookup(
        _get_latest_tei_files(store.read().drop("sha256"), existing)
    )
    has_failed = F.col("error_text").isNotNull()

    batches = split_by_key(
        pdfs.join(already_converted, "file_name", "left_anti"), "file_name", instalments
    )
    results = reduce(
        DataFrame.union,
        (_convert_and_store(batch, converter, store) for batch in batches),
    )
    sinks.write_csv(
        results.filter(has_failed),
        f"{output_dir}/failures.csv",
        ["file_name", "error_text"],
    )

    processed = results.withColumn(
        "status", F.when(has_failed, "failed").otherwise("converted")
    )
    skipped = already_converted.join(pdfs, "file_name", "left_semi").withColumn(
        "status", F.lit("skipped")
    )
    report = processed.unionByName(skipped, allowMissingColumns=True)
    return report.select("file_name", "status", "file_path", "tei_bytes", "error_text")


def _convert_and_store(
    pdfs: DataFrame, converter: Converter, store: TeiStore
) -> DataFrame:
    """Convert ``pdfs``, store the TEI, and return each ``file_path`` with its ``tei_bytes`` or ``error_text``."""
    files = materialize(inspect_files(pdfs))
    valid_files = files.filter(F.col("defect").isNull())
    unconverted_files = attach(
        valid_files, store.read().select("sha256").distinct(), ["sha256"], "left_anti"
    )
    results = store.add(convert_distinct(pdfs, unconverted_files, converter))
    store.add(
        reuse_conversions(
            valid_files.join(results, "file_name", "left_anti"), store.read()
        )
    )

    files_with_sizes = files.join(
        store.read().select("file_name", "tei_bytes"), "file_name", "left"
    )
    report = materialize(
        attach(
            files_with_sizes, results.select("sha256", "error_text"), ["sha256"]
        ).select(
            "file_name",
            tei_path(F.col("file_name")).alias("file_path"),
            "tei_bytes",
            F.coalesce("defect", "error_text").alias("error_text"),
        )
    )
    release(files)
    return report


def _get_latest_tei_files(
    tei_files: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the latest non-empty TEI file for each PDF file name."""
    if existing is not None:
        path = F.col("file_path")
        columns = {
            "file_name": replace_suffix(base_name(path), ".pdf"),
            "tei_bytes": size_bytes(F.col("payload")),
        }
        tei_files = tei_files.unionByName(
            existing.filter(is_xml_path(path))
            .withColumns(columns)
            .filter("tei_bytes > 0")
        )
    latest_files = first_per_group(
        tei_files, ["file_name"], [F.desc("modified_at"), F.desc("file_path")]
    )
    return latest_files.select("file_name", "file_path", "tei_bytes")
