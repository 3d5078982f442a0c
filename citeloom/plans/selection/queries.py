"""Queries that build each run's enriched dataset, quality reports and shortlist from its hit tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs import selection
from citeloom.operators import citations, enrichment, quality, scoring
from citeloom.operators.hits import (
    ROW_NUMBER_COLUMN,
    compare_modes,
    get_first_hits,
    number_hits,
    summarize_papers,
    with_export_columns,
)
from citeloom.operators.lookups import find_failed_runs
from citeloom.operators.records import get_current_papers
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.sources.tables import load_table
from citeloom.workspace import new_temp_path, materialize


def load_hit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's precise and broad hits as one numbered table, normalising numeric values and tag lists."""
    return with_export_columns(
        number_hits(selection.read_hits(spark, data_dir))
    ).select(
        "hit_id",
        "run_id",
        ROW_NUMBER_COLUMN,
        "mode",
        "_mode_display",
        "paperId",
        "title",
        "publication_date",
        "year",
        "publication_types",
        "fields_of_study",
        "influential_citation_count",
        "references_pages",
    )


def first_hit_per_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits by run and paper, keeping the first hit."""
    return summarize_papers(number_hits(selection.read_hits(spark, data_dir)))


def mode_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's papers by the search mode that found them: precise only, broad only or both."""
    return compare_modes(selection.read_hits(spark, data_dir))


def resolve_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each hit's DOI from its DOI column, the paper's external ids or its PDF URL."""
    papers = get_current_papers(load_table(spark, data_dir, "paper_records"))
    return enrichment.resolve_hit_dois(selection.read_hits(spark, data_dir), papers)


def max_cited_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cited year per run and paper, as of the paper's publication year."""
    papers = get_first_hits(selection.read_hits(spark, data_dir))
    return citations.get_latest_cited_years(
        papers, load_table(spark, data_dir, "reference_lists")
    )


def build_paper_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: SelectionParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run the selection stage and return each hit with its DOI, pages, citations, h-indexes and latest cited year."""
    return selection.run_selection(
        spark, data_dir, output_dir or new_temp_path(spark, "selection"), params
    )


def export_review_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's dataset as a screening sheet of string columns and write one CSV per run."""
    dataset = materialize(selection.build_paper_dataset(spark, data_dir))
    return selection.write_screening_sheets(
        dataset, output_dir or new_temp_path(spark, "selection")
    )


def gate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich only the runs whose paper and author lookups all succeeded, and flag the others."""
    hits = selection.read_hits(spark, data_dir)
    flagged_hits = enrichment.enrich_complete_runs(
        hits,
        selection.read_paper_metadata(hits, data_dir),
        find_failed_runs(load_table(spark, data_dir, "lookup_calls")),
    )
    return with_export_columns(flagged_hits).select(
        "run_id",
        ROW_NUMBER_COLUMN,
        "paperId",
        "enriched",
        "abstract",
        "doi",
        "citation_count",
        "pages_total",
        "_max_cited_year",
        "mean_author_hindex",
    )


def enrichment_run_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: SelectionParams = DEFAULT_PARAMS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write and return each run's provenance: input and output row counts, requested and unique ids, and weights."""
    return selection.write_run_stats(
        selection.read_hits(spark, data_dir),
        _enriched_hits(spark, data_dir),
        output_dir or new_temp_path(spark, "selection"),
        params,
        run_time or selection.utc_now(),
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each enriched column per run and mode."""
    return quality.compute_column_coverage(_enriched_hits(spark, data_dir))


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits whose title, date or year conflicts with the fetched record."""
    papers = get_current_papers(load_table(spark, data_dir, "paper_records"))
    return quality.find_conflicts(selection.read_hits(spark, data_dir), papers)


def selection_metrics(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the five selection metrics for each run's papers."""
    return selection.compute_paper_metrics(spark, data_dir, params)


def scale_metrics(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Clip the metrics to per-run quantiles and scale them to [0, 1]."""
    return selection.compute_scaled_metrics(spark, data_dir, params)


def rank_papers(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return each run's top papers by weighted score."""
    return scoring.build_shortlist(
        selection.compute_scaled_metrics(spark, data_dir, params), params
    )


def rank_weight_sensitivity(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Measure how much each run's shortlist changes when one weight is set to zero."""
    return scoring.compute_weight_sensitivity(
        materialize(selection.compute_scaled_metrics(spark, data_dir, params)), params
    )


def shortlist_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: SelectionParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Return the shortlisted papers of all runs as one download manifest and write it as CSV."""
    output_dir = output_dir or new_temp_path(spark, "selection")
    return selection.write_shortlist_manifest(spark, data_dir, output_dir, params)


def _enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = selection.read_hits(spark, data_dir)
    return enrichment.enrich_hits(hits, selection.read_paper_metadata(hits, data_dir))
