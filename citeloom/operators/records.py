"""Derive the current state of paper and author records from their lookup logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.identifiers import (
    doi_from_external_ids,
    doi_from_url,
    resolve_author_id,
    resolve_paper_id,
)
from citeloom.functions.json_values import canonical_json, json_key_count, parse_json
from citeloom.functions.numbers import page_count
from citeloom.functions.reuse import built_once
from citeloom.functions.text import empty_to_null
from citeloom.operators.skew import first_per_group, with_neighbours
from citeloom.workspace import materialize

REFRESHED_FIELDS = (
    "abstract",
    "doi",
    "is_open_access",
    "open_access_pdf_url",
    "journal_pages_range",
    "pages_total",
    "references_count",
    "citation_count",
)


def identify_papers(log: DataFrame) -> DataFrame:
    """Resolve ``paper_id`` from the top-level or nested field, dropping null responses."""
    paper_id = resolve_paper_id(F.col("paper_id"), F.col("paper.paper_id"))
    return (
        log.withColumn("paper_id", paper_id)
        .drop("paper")
        .filter(F.col("paper_id").isNotNull())
    )


def identify_authors(log: DataFrame) -> DataFrame:
    """Resolve and trim ``author_id`` from the top-level or nested field, dropping null responses."""
    author_id = resolve_author_id(F.col("author_id"), F.col("author.author_id"))
    return (
        log.withColumn("author_id", author_id)
        .drop("author")
        .filter(F.col("author_id").isNotNull())
    )


def latest_record_per_key(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key in log order. The whole row is kept, so its nulls overwrite older values."""
    return first_per_group(records, [key], [F.desc("record_seq")])


def get_current_papers(log: DataFrame) -> DataFrame:
    """Return the latest record for each paper."""
    return latest_record_per_key(identify_papers(log), "paper_id")


def get_current_authors(log: DataFrame) -> DataFrame:
    """Return the latest record for each author."""
    return latest_record_per_key(identify_authors(log), "author_id")


def with_derived_paper_columns(papers: DataFrame) -> DataFrame:
    """Add the dataset columns that are derived from a paper record.

    These are ``doi`` with its ``doi_source``, canonical ``external_ids`` with their ``key_count``,
    ``open_access_pdf_url``, ``journal_pages_range``, ``pages_total`` and ``references_count``.
    """
    return reduce(DataFrame.withColumns, _derived_column_steps(), papers).drop(
        "parsed_ids", "listed_doi", "linked_doi"
    )


@built_once
def _derived_column_steps() -> list[dict[str, Column]]:
    url = F.col("open_access_pdf.url")
    page_range = F.col("journal.pages")
    parsed_ids = F.col("parsed_ids")
    external_ids_doi = F.col("listed_doi")
    url_doi = F.col("linked_doi")
    return [
        {"parsed_ids": parse_json(F.col("external_ids"))},
        {
            "listed_doi": doi_from_external_ids(parsed_ids),
            "linked_doi": doi_from_url(url),
        },
        {
            "abstract": empty_to_null(F.col("abstract")),
            "doi": F.coalesce(external_ids_doi, url_doi),
            "doi_source": F.when(external_ids_doi.isNotNull(), "external_ids").when(
                url_doi.isNotNull(), "url"
            ),
            "external_ids": canonical_json(F.col("external_ids"), parsed_ids),
            "key_count": json_key_count(parsed_ids),
            "open_access_pdf_url": empty_to_null(url),
            "journal_pages_range": empty_to_null(page_range),
            "pages_total": page_count(page_range),
            "references_count": F.col("reference_count"),
        },
    ]


def extract_field_updates(log: DataFrame) -> DataFrame:
    """Extract each record's non-null field values, versioned by ``record_seq``."""

    def build_versioned_value(name: str) -> Column:
        update = F.struct("record_seq", F.col(name).alias("value"))
        return F.when(F.col(name).isNotNull(), update).alias(name)

    # An empty page range is a valid update and overwrites the stored value.
    papers = with_derived_paper_columns(identify_papers(log)).withColumn(
        "journal_pages_range", F.col("journal.pages")
    )
    return papers.select(
        "paper_id",
        F.col("record_seq").alias("last_seq"),
        *map(build_versioned_value, REFRESHED_FIELDS)
    )


def merge_field_updates(updates: DataFrame) -> DataFrame:
    """Keep each paper's latest non-null value per field, except for the DOI, where the earliest is kept."""
    field_aggs = (
        (F.min if name == "doi" else F.max)(name).alias(name)
        for name in REFRESHED_FIELDS
    )
    return updates.groupBy("paper_id").agg(
        F.max("last_seq").alias("last_seq"), *field_aggs
    )


def extract_field_values(merged_updates: DataFrame) -> DataFrame:
    """Unwrap merged updates into plain values, dropping each field's ``record_seq``."""
    values = (F.col(name)["value"].alias(name) for name in REFRESHED_FIELDS)
    return merged_updates.select("paper_id", "last_seq", *values)


def build_citation_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a paper's consecutive lookups with the same citation count into one row."""
    citation_count = F.col("citation_count")
    lookups = (
        identify_papers(log)
        .filter(citation_count.isNotNull())
        .select("paper_id", "record_seq", "fetched_at", citation_count)
    )
    changes = materialize(
        with_neighbours(lookups, ["paper_id"], ["record_seq"], ["citation_count"])
        .filter(~citation_count.eqNullSafe(F.col("previous.citation_count")))
        .drop("previous", "next")
        .withColumnsRenamed(
            {
                "record_seq": "from_seq",
                "position": "lookup_no",
                "group_size": "all_lookups",
            }
        )
    )
    versions = with_neighbours(
        changes, ["paper_id"], ["from_seq"], ["citation_count", "from_seq", "lookup_no"]
    )
    return versions.select(
        "paper_id",
        F.col("position").alias("version_no"),
        citation_count,
        "from_seq",
        F.col("next.from_seq").alias("to_seq"),
        "fetched_at",
        (
            F.coalesce("next.lookup_no", F.col("all_lookups") + 1) - F.col("lookup_no")
        ).alias("lookups"),
        F.try_subtract(citation_count, "previous.citation_count").alias("count_change"),
    )
