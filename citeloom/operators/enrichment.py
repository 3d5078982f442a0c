"""Enrich hits with paper records, author records and reference lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.authors import with_hindex_stats
from citeloom.operators.citations import cited_years, latest_cited_year
from citeloom.operators.hits import (
    ENTERED_COLUMN_TYPES,
    ROW_NUMBER_COLUMN,
    get_first_hits,
    with_row_number_and_citing_year,
)
from citeloom.operators.records import (
    get_current_authors,
    with_derived_paper_columns,
    identify_papers,
    latest_record_per_key,
)
from citeloom.operators.skew import attach
from citeloom.workspace import materialize_with_broadcast_flag

# The columns of an exported dataset, in order. The screening sheet uses the first 21.
DATASET_TYPES = {
    "mode": "string",
    "paperId": "string",
    "title": "string",
    "publication_date": "string",
    "year": "int",
    "publication_types": "string",
    "fields_of_study": "string",
    "influential_citation_count": "bigint",
    "citation_count": "bigint",
    "abstract": "string",
    "external_ids": "string",
    "doi": "string",
    "is_open_access": "boolean",
    "open_access_pdf_url": "string",
    "journal_pages_range": "string",
    "pages_total": "bigint",
    "references_pages": "bigint",
    "references_count": "bigint",
    "_max_cited_year": "int",
    "authors_hindex_list": "string",
    "mean_author_hindex": "double",
    "_prov_csv_row": "bigint",
    "_mode_display": "string",
}
DATASET_COLUMNS = tuple(DATASET_TYPES)
SHEET_COLUMNS = DATASET_COLUMNS[:21]

_FETCHED_COLUMNS = (
    *(name for name in ENTERED_COLUMN_TYPES if name != "_max_cited_year"),
    "abstract",
    "doi",
)


def build_paper_metadata(
    hits: DataFrame,
    paper_log: DataFrame,
    author_log: DataFrame,
    reference_lists: DataFrame,
) -> DataFrame:
    """Build the metadata for each paper in ``hits`` that has a record, once per paper across all runs.

    If the hit ids are small enough to broadcast, other papers in the logs are filtered out during the scan.
    Only the cited years are shuffled, never the full reference lists.
    """
    paper_ids, is_broadcast = materialize_with_broadcast_flag(
        hits.select("paper_id").distinct()
    )
    records = identify_papers(paper_log).join(paper_ids, "paper_id", "left_semi")
    if is_broadcast:
        reference_lists = reference_lists.join(paper_ids, "paper_id", "left_semi")
    papers = with_hindex_stats(
        with_derived_paper_columns(latest_record_per_key(records, "paper_id")),
        get_current_authors(author_log),
    )
    return papers.join(cited_years(reference_lists), "paper_id", "left").select(
        "paper_id",
        *(F.col(name).alias(f"fetched_{name}") for name in _FETCHED_COLUMNS),
        F.col("journal.pages").isNotNull().alias("states_pages"),
        "cited_years",
    )


def enrich_hits(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add row numbers and paper metadata to the cleaned hits, without dropping or duplicating rows.

    Fetched values take precedence and input values are the fallback, except for the DOI, where the order is
    reversed. Title, date and year always come from the hit, but the latest cited year is relative to the year
    of the paper's first hit. Full hit rows are shuffled at most twice.
    """
    return _join_metadata(with_row_number_and_citing_year(hits), metadata)


def enrich_first_hits(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Enrich each paper's first hit per run as in :func:`enrich_hits`, without adding row numbers."""
    return _join_metadata(
        get_first_hits(hits).withColumn("citing_year", F.col("year")), metadata
    )


def _join_metadata(
    hits: DataFrame, metadata: DataFrame, should_enrich: Column | None = None
) -> DataFrame:
    lookup_id = (
        F.col("paper_id")
        if should_enrich is None
        else F.when(should_enrich, F.col("paper_id"))
    )
    metadata = metadata.withColumnRenamed("paper_id", "lookup_id")
    fetched = {name: F.col(f"fetched_{name}") for name in _FETCHED_COLUMNS}
    fetched["_max_cited_year"] = latest_cited_year(
        F.col("cited_years"), F.col("citing_year")
    )
    merged = fetched | {
        name: _coalesce_by_precedence(name, fetched[name])
        for name in hits.columns
        if name in fetched
    }
    joined = attach(hits.withColumn("lookup_id", lookup_id), metadata, ["lookup_id"])
    return joined.withColumns(merged).drop(*metadata.columns, "citing_year")


def _coalesce_by_precedence(name: str, fetched: Column) -> Column:
    if name == "journal_pages_range":
        return F.when(F.col("states_pages"), fetched).otherwise(F.col(name))
    return F.coalesce(name, fetched) if name == "doi" else F.coalesce(fetched, name)


def enrich_complete_runs(
    hits: DataFrame, metadata: DataFrame, failed_runs: DataFrame
) -> DataFrame:
    """Enrich only the runs not in ``failed_runs``, and flag their rows in the ``enriched`` column.

    Papers with and without fetched values cannot be ranked against each other, so a run whose lookups
    partly failed keeps its input values in every row.
    """
    numbered = with_row_number_and_citing_year(hits)
    flagged = attach(
        numbered,
        failed_runs.select("run_id", F.lit(False).alias("enriched")),
        ["run_id"],
    )
    return _join_metadata(
        flagged.fillna(True, ["enriched"]), metadata, F.col("enriched")
    )


def resolve_hit_dois(hits: DataFrame, papers: DataFrame) -> DataFrame:
    """Resolve each cleaned hit's ``doi`` and its ``doi_source``: the input value, external ids or PDF link."""
    fetched = with_derived_paper_columns(papers).select(
        "paper_id", F.col("doi").alias("fetched_doi"), "doi_source"
    )
    return attach(hits, fetched, ["paper_id"]).select(
        "hit_id",
        F.coalesce("doi", "fetched_doi").alias("doi"),
        F.when(F.col("doi").isNotNull(), "input")
        .otherwise(F.col("doi_source"))
        .alias("doi_source"),
    )


def conform_dataset(df: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Select ``keys`` and the 23 dataset columns in order, filling missing columns with null and dropping extras."""
    return df.select(
        *keys,
        *(
            _column_or_null(df, name).cast(dtype).alias(name)
            for name, dtype in DATASET_TYPES.items()
        ),
    )


def conform_sheet(df: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Select ``keys``, ``sheet_row`` and the 21 sheet columns as strings, with ``''`` for missing values."""

    def format_cell(name: str) -> Column:
        text = _column_or_null(df, name).cast("string")
        if DATASET_TYPES[name] == "boolean":
            text = F.upper(text)
        elif DATASET_TYPES[name] == "double":
            text = F.when(
                text.contains("E"), text.try_cast("decimal(38, 20)").cast("string")
            ).otherwise(text)
        return F.coalesce(text, F.lit("")).alias(name)

    return df.select(
        *keys,
        (F.col(ROW_NUMBER_COLUMN) + 1).alias("sheet_row"),
        *map(format_cell, SHEET_COLUMNS),
    )


def _column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None)
