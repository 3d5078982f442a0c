"""Queries that plan and run downloads. Recorded responses are replayed unless ``network`` is provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.documents import content_digest
from citeloom.jobs.download import (
    DownloadResult,
    PdfStore,
    check_manifest,
    download_in_batches,
    run_downloads,
)
from citeloom.operators import manifest, responses
from citeloom.operators.fetching import Network, RecordedNetwork, collect_failures
from citeloom.sources.tables import load_table, load_text_table
from citeloom.workspace import new_temp_path


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest row with its validation result and rejection reason, if any."""
    return check_manifest(load_table(spark, data_dir, "manifest_rows"))


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid manifest row with its file name, request origin and whether the file is already stored."""
    return manifest.plan_tasks(
        _load_download_tasks(spark, data_dir),
        load_table(spark, data_dir, "stored_pdfs"),
    ).select(
        "row_idx",
        "paper_id",
        "url",
        "file_name",
        "origin",
        "referer",
        "already_stored",
        "turn",
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names shared by different papers."""
    return manifest.find_name_collisions(
        _load_download_tasks(spark, data_dir),
        load_table(spark, data_dir, "stored_pdfs"),
    )


def acquire_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Run the download stage and return each manifest row's outcome: rejected, skipped, fetched or failed."""
    return _run_download_stage(spark, data_dir, output_dir, network).outcomes


def report_download_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Run the download stage and return a report of rejected rows and failed fetches."""
    return collect_failures(
        _run_download_stage(spark, data_dir, output_dir, network).outcomes
    )


def fetch_with_fallbacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Run the download stage and return every fetch attempt, including those by fallback fetchers."""
    return _run_download_stage(spark, data_dir, output_dir, network).attempts.drop(
        "wave_id"
    )


def resume_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Interrupt a download run after its first batch, resume it, and return the resulting store contents."""
    output_dir = output_dir or new_temp_path(spark, "download")
    network = network or RecordedNetwork(load_table(spark, data_dir, "fetch_responses"))
    store = PdfStore(spark, f"{output_dir}/store")
    store.adopt(load_table(spark, data_dir, "stored_pdfs"))
    next(
        download_in_batches(
            _load_download_tasks(spark, data_dir),
            store,
            f"{output_dir}/reports",
            network,
            instalments=2,
        )
    )

    reopened_store = PdfStore(spark, f"{output_dir}/store")
    run_downloads(
        load_table(spark, data_dir, "manifest_rows"),
        reopened_store,
        f"{output_dir}/reports",
        network,
    )
    return reopened_store.read().select(
        "file_name",
        F.when(F.col("paper_id").isNull(), "kept").otherwise("fetched").alias("source"),
        "paper_id",
        "size_bytes",
        content_digest(F.col("payload")).alias("sha256"),
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as an actual PDF, mislabelled as a PDF, or neither."""
    return responses.classify_responses(load_table(spark, data_dir, "fetch_responses"))


def resolve_url_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final download outcome per URL, after up to four attempts and two fallbacks."""
    return responses.compute_url_outcomes(
        load_table(spark, data_dir, "fetch_responses")
    )


def origin_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many URLs per host return a PDF and which fetcher succeeds."""
    return responses.compute_origin_health(resolve_url_outcomes(spark, data_dir))


def stored_pdf_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each stored file and identify duplicates to detect publishers' stub PDFs."""
    return responses.fingerprint_files(load_table(spark, data_dir, "stored_pdfs"))


def _load_download_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.build_download_tasks(
        manifest.validate_rows(load_table(spark, data_dir, "manifest_rows"))
    )


def _run_download_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None, network: Network | None
) -> DownloadResult:
    output_dir = output_dir or new_temp_path(spark, "download")
    return run_downloads(
        load_table(spark, data_dir, "manifest_rows"),
        PdfStore(
            spark,
            f"{output_dir}/store",
            existing=load_table(spark, data_dir, "stored_pdfs"),
        ),
        f"{output_dir}/reports",
        network or RecordedNetwork(load_table(spark, data_dir, "fetch_responses")),
    )
