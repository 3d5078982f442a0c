"""Queries that fetch and refresh metadata and compute derived fields."""

from collections.abc import Callable
from contextlib import closing
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.jobs.lookup import (
    MetadataService,
    fetch_metadata,
    fetch_reference_lists,
    run_lookups,
)
from citeloom.jobs.requests import (
    run_request_batches,
    run_requests,
    build_replay_service,
)
from citeloom.operators import authors, citations, lookups, records
from citeloom.operators.calls import Service
from citeloom.operators.hits import clean_hits, is_precise, paper_id_batches
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.sources import filesystem
from citeloom.sources.keyed import KeyedTable
from citeloom.sources.sinks import append_json_lines
from citeloom.sources.tables import load_table
from citeloom.streaming.records import (
    load_current_authors,
    load_current_papers,
    load_paper_fields,
)
from citeloom.workspace import new_temp_path


def batch_paper_ids(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Split each run's paper ids into lookup batches, preserving row order."""
    batches = paper_id_batches(
        load_table(spark, data_dir, "hit_rows"), params.batch_size
    )
    return batches.select("run_id", *_batch_columns())


def batch_author_ids(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Sort the distinct author ids of all fetched records and split them into lookup batches."""
    batches = authors.author_id_batches(
        load_table(spark, data_dir, "paper_records"), params.batch_size
    )
    return batches.select(*_batch_columns())


def lookup_paper_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: SelectionParams = DEFAULT_PARAMS,
    lookup: lookups.Lookup | None = None,
) -> DataFrame:
    """Resolve each run's id batches with ``lookup``, which defaults to replaying the recorded logs."""
    output_dir = output_dir or new_temp_path(spark, "lookup")
    if lookup is None:
        papers = _load_current_papers(spark, data_dir)
        calls = load_table(spark, data_dir, "lookup_calls")
        lookup = lookups.with_recorded_failures(
            lookups.table_lookup(papers, "paper_id"), calls, "paper"
        )
    batches = paper_id_batches(
        load_table(spark, data_dir, "hit_rows"), params.batch_size
    )
    responses = run_lookups(batches, lookup, f"{output_dir}/answers.jsonl")
    is_from_log = "record_seq" in responses.schema["record"].dataType.names
    return responses.select(
        "run_id",
        "batch_no",
        "slot",
        F.col("requested_id").alias("paper_id"),
        "ok",
        F.col("record").isNotNull().alias("found"),
        (
            F.col("record.record_seq") if is_from_log else F.lit(None).cast("bigint")
        ).alias("record_seq"),
        "record.title",
        "record.citation_count",
    )


def fetch_hit_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: MetadataService | None = None,
) -> DataFrame:
    """Fetch only the papers, authors and reference lists required by the hits, and count the records found.

    Precise hits are processed first so that screening can begin; a second pass over all hits requests only
    records missing from the logs. By default, the recorded logs are replayed, producing a self-contained subset.
    """
    service = service or MetadataService(
        paper=lookups.table_lookup(_load_current_papers(spark, data_dir), "paper_id"),
        author=lookups.table_lookup(
            _load_current_authors(spark, data_dir), "author_id"
        ),
        references=lookups.table_lookup(
            load_table(spark, data_dir, "reference_lists"), "paper_id"
        ),
    )
    hits, output_dir = load_table(
        spark, data_dir, "hit_rows"
    ), output_dir or new_temp_path(spark, "lookup")
    precise_counts, remaining_counts = (
        fetch_metadata(hit_subset, service, output_dir).select(
            F.lit(name).alias("hits"), "*"
        )
        for name, hit_subset in (
            ("precise", hits.filter(is_precise())),
            ("remaining", hits),
        )
    )
    return precise_counts.union(remaining_counts)


def lookup_reference_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup: lookups.Lookup | None = None,
) -> DataFrame:
    """Fetch each hit's reference list. A failed request affects only that paper's latest cited year."""
    if lookup is None:
        reference_lists, calls = (
            load_table(spark, data_dir, name)
            for name in ("reference_lists", "lookup_calls")
        )
        lookup = lookups.with_recorded_failures(
            lookups.table_lookup(reference_lists, "paper_id"), calls, "references"
        )
    hits = clean_hits(load_table(spark, data_dir, "hit_rows"))
    return fetch_reference_lists(
        hits, lookup, output_dir or new_temp_path(spark, "lookup")
    )


def log_lookup_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: SelectionParams = DEFAULT_PARAMS,
    service: Service | None = None,
) -> DataFrame:
    """Send each run's requests with retries, stop and resume after the first batch, and return the call log.

    The recorded logs are replayed unless ``service`` is provided.
    """
    hits = load_table(spark, data_dir, "hit_rows")
    output_dir = output_dir or new_temp_path(spark, "lookup")
    service = service or build_replay_service(spark, data_dir)
    batched_service = replace(service, pace=replace(service.pace, min_waves=2))
    with closing(
        run_request_batches(hits, batched_service, output_dir, params)
    ) as batches:
        next(batches, None)
    call_log = run_requests(hits, service, output_dir, params)
    return call_log.select(
        *lookups.REQUEST_KEYS, "attempt", "id_count", "http_status", "outcome"
    )


def lookup_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load, retries, throttling and failed requests per metadata service endpoint."""
    return lookups.build_retry_report(load_table(spark, data_dir, "lookup_calls"))


def canonical_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each paper's external ids as canonical JSON, so that equal maps produce identical strings."""
    return records.with_derived_paper_columns(
        _load_current_papers(spark, data_dir)
    ).select("paper_id", "external_ids", "key_count")


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each paper's page count from its journal page range."""
    return records.with_derived_paper_columns(
        _load_current_papers(spark, data_dir)
    ).select("paper_id", "journal_pages_range", "pages_total")


def author_hindex_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the h-indexes of each paper's authors in byline order, and their mean."""
    papers = authors.with_hindex_stats(
        _load_current_papers(spark, data_dir), _load_current_authors(spark, data_dir)
    )
    return papers.select(
        "paper_id",
        "authors_listed",
        "authors_rated",
        "authors_hindex_list",
        "mean_author_hindex",
    )


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's paper count, citations and h-index over fetched papers, alongside the reported h-index."""
    return authors.compute_author_metrics(
        _load_current_papers(spark, data_dir), _load_current_authors(spark, data_dir)
    )


def citation_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each paper's citation count history from repeated lookups, with one version per change."""
    return records.build_citation_history(load_table(spark, data_dir, "paper_records"))


def scan_reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten reference lists in either layout into citation edges with years."""
    return citations.build_citation_edges(
        load_table(spark, data_dir, "reference_lists")
    )


def reference_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reference ages and the frequency of future-dated references per citing year."""
    reference_lists, corpus = (
        load_table(spark, data_dir, name)
        for name in ("reference_lists", "paper_corpus")
    )
    return citations.compute_reference_age_profile(reference_lists, corpus)


def _load_current_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_current_papers(load_table(spark, data_dir, "paper_records"))


def _load_current_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_current_authors(load_table(spark, data_dir, "author_records"))


def _batch_columns() -> list[Column]:
    return [
        F.col("batch_no"),
        F.size("ids").alias("id_count"),
        F.array_join("ids", ",").alias("ids"),
    ]
