"""Selection stage: build datasets, screening sheets and shortlists from hit tables and fetched metadata."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators import enrichment, scoring
from citeloom.operators.hits import clean_hits, get_first_hits, with_export_columns
from citeloom.operators.quality import run_stats
from citeloom.operators.records import get_current_papers
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.sources import sinks
from citeloom.sources.datasets import DatasetStore, export_datasets
from citeloom.sources.tables import load_table
from citeloom.workspace import materialize


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for job log timestamps."""
    return datetime.now(UTC)


def run_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    params: SelectionParams = DEFAULT_PARAMS,
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Enrich every run in ``data_dir`` and return the dataset.

    Overwrites each run's ``dataset`` and appends its record to ``run_stats`` in ``output_dir``.
    The start and end times are logged to ``provenance``.
    """
    started_at = clock()
    provenance_path = f"{output_dir}/provenance"
    sinks.append_log_line(
        spark, provenance_path, f"Run start: {started_at.isoformat()}"
    )
    dataset = DatasetStore(spark, f"{output_dir}/dataset").replace_runs(
        build_paper_dataset(spark, data_dir)
    )
    write_run_stats(read_hits(spark, data_dir), dataset, output_dir, params, started_at)
    sinks.append_log_line(spark, provenance_path, f"Run end: {clock().isoformat()}")
    return dataset


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the hits of all runs."""
    return clean_hits(load_table(spark, data_dir, "hit_rows"))


def read_paper_metadata(hits: DataFrame, data_dir: str) -> DataFrame:
    """Read the fetched metadata for each paper in ``hits``."""
    tables = ("paper_records", "author_records", "reference_lists")
    return enrichment.build_paper_metadata(
        hits, *(load_table(hits.sparkSession, data_dir, name) for name in tables)
    )


def build_paper_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 23-column dataset for all runs, with one row per hit."""
    hits = read_hits(spark, data_dir)
    enriched = enrichment.enrich_hits(hits, read_paper_metadata(hits, data_dir))
    return enrichment.conform_dataset(with_export_columns(enriched))


def export_enriched(
    hit_rows: DataFrame, data_dir: str, export_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Enrich hits with the metadata in ``data_dir`` and export each run. The hits may already have dataset columns."""
    enriched = enrichment.enrich_hits(
        clean_hits(hit_rows), read_paper_metadata(hit_rows, data_dir)
    )
    dataset = materialize(
        enrichment.conform_dataset(with_export_columns(enriched), ["hit_id", "run_id"])
    )
    export_datasets(dataset, export_dir, file_format)
    return dataset


def compute_paper_metrics(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the selection metrics for every run's papers."""
    hits = read_hits(spark, data_dir)
    papers = enrichment.enrich_first_hits(hits, read_paper_metadata(hits, data_dir))
    return scoring.compute_metrics(papers, params)


def compute_scaled_metrics(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the selection metrics and quantile-scale them within each run."""
    return scoring.quantile_scale(
        materialize(compute_paper_metrics(spark, data_dir, params)), params
    )


def write_run_stats(
    hits: DataFrame,
    dataset: DataFrame,
    output_dir: str,
    params: SelectionParams,
    run_time: datetime,
) -> DataFrame:
    """Append one JSON record per run to ``run_stats``, timestamped with ``run_time``, and return the counts."""
    stats = materialize(run_stats(hits, dataset, params.weights))
    timestamped_stats = stats.withColumn(
        "timestamp_utc", F.lit(run_time.astimezone(UTC).isoformat())
    )
    sinks.append_json_lines(timestamped_stats, f"{output_dir}/run_stats")
    return stats


def write_screening_sheets(dataset: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite each run's all-string screening ``sheet`` and return its rows. ``dataset`` is read twice."""
    sheet = enrichment.conform_sheet(dataset)
    sinks.write_csv(
        sheet,
        f"{output_dir}/sheet",
        enrichment.SHEET_COLUMNS,
        ["run_id"],
        ["sheet_row"],
    )
    return sheet


def write_shortlist_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    params: SelectionParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Replace ``manifest.csv`` by the shortlisted papers of all runs, ready for the download stage."""
    manifest = scoring.build_download_manifest(
        scoring.build_shortlist(
            compute_scaled_metrics(spark, data_dir, params), params
        ),
        get_first_hits(read_hits(spark, data_dir)),
        get_current_papers(load_table(spark, data_dir, "paper_records")),
    )
    sinks.write_csv(
        manifest, f"{output_dir}/manifest.csv", manifest.columns, order=["row_idx"]
    )
    return manifest
