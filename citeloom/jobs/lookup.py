"""Fetch metadata for search hits and keep an audit log of the responses."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.authors import distinct_author_ids
from citeloom.operators.citations import latest_cited_year, reference_years
from citeloom.operators.hits import (
    RUN_PAPER_KEYS,
    batch_ids,
    get_first_hits,
    hit_order,
    filter_hits_with_id,
)
from citeloom.operators.lookups import Lookup, RemoteLookup
from citeloom.operators.records import (
    get_current_papers,
    identify_authors,
    identify_papers,
)
from citeloom.operators.skew import attach, first_large_per_group, number_rows
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.sources import filesystem, sinks
from citeloom.sources.growing import AppendOnlyTable
from citeloom.sources.metadata import (
    ENDPOINTS,
    append_records,
    append_reference_lists,
    load_appendable_table,
)
from citeloom.sources.schemas import empty_table
from citeloom.sources.tables import TABLES
from citeloom.workspace import materialize, release


class MetadataService(NamedTuple):
    """One lookup per endpoint: paper records, author records and reference lists."""

    paper: Lookup
    author: Lookup
    references: Lookup


def run_lookups(batches: DataFrame, lookup: Lookup, audit_log: str) -> DataFrame:
    """Run a :func:`lookup_pass` and return its responses."""
    with lookup_pass(batches, lookup, audit_log) as responses:
        return responses


@contextmanager
def lookup_pass(
    batches: DataFrame, lookup: Lookup, audit_log: str
) -> Iterator[DataFrame]:
    """Run ``lookup`` once per batch, append the responses to a JSON Lines log and yield them.

    A remote lookup's responses are logged after each wave of requests, and the pass is marked complete when the
    ``with`` block succeeds. Until then, a rerun reuses the logged responses and requests only the remaining batches.
    """
    if not isinstance(lookup, RemoteLookup):
        responses = materialize(lookup(batches))
        sinks.append_json_lines(responses, audit_log)
        yield responses
        return
    spark = batches.sparkSession
    batches = materialize(batches.withColumn("ids_digest", F.xxhash64("ids")))
    keys = batches.drop("ids").columns
    schema = lookup(batches).schema
    pass_name = f"pass{filesystem.count_children(spark, audit_log, '_finished-*')}"

    def read_log() -> DataFrame:
        if not filesystem.exists(spark, audit_log):
            return empty_table(spark, schema)
        return spark.read.schema(schema).json(
            audit_log, pathGlobFilter=f"part-{pass_name}-*"
        )

    for wave in lookup.pace.waves(batches.join(read_log(), keys, "left_anti")):
        sinks.append_json_lines(lookup(wave), audit_log, f"part-{pass_name}")
    responses = materialize(
        read_log()
        .join(batches, keys, "left_semi")
        .dropDuplicates([*keys, "slot"])
        .drop("ids_digest")
    )
    release(batches)
    yield responses
    filesystem.create_marker(spark, f"{audit_log}/_finished-{pass_name}")


def fetch_metadata(
    hits: DataFrame,
    service: MetadataService,
    data_dir: str,
    params: SelectionParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fetch the missing papers, authors and reference lists for ``hits`` into the tables in ``data_dir``.

    Ids are deduplicated across runs and skipped if already present in a table or its raw files. Failed ids
    remain missing, so a rerun requests only those. An interruption loses at most the in-flight wave of requests.
    Returns the number of ids requested, found and failed per endpoint.
    """
    spark = hits.sparkSession

    def read_table(name: str) -> DataFrame:
        return load_appendable_table(spark, data_dir, name)

    def fetch_missing(
        endpoint: str, required_ids: DataFrame, existing: DataFrame
    ) -> DataFrame:
        [id_column] = required_ids.columns
        missing_ids = materialize(
            required_ids.join(
                existing.select(id_column).distinct(), id_column, "left_anti"
            )
        )
        batches = batch_ids(missing_ids, id_column, [], [id_column], params.batch_size)
        with lookup_pass(
            batches, getattr(service, endpoint), f"{data_dir}/answers/{endpoint}.jsonl"
        ) as responses:
            if endpoint == "references":
                append_reference_lists(responses, data_dir)
            else:
                append_records(
                    responses.withColumn("fetched_at", F.now()),
                    data_dir,
                    ENDPOINTS[endpoint].table,
                )
        release(missing_ids)
        return _summarize_responses(responses.withColumn("endpoint", F.lit(endpoint)))

    paper_ids = filter_hits_with_id(hits).select("paper_id").distinct()
    paper_stats = fetch_missing(
        "paper", paper_ids, identify_papers(read_table("paper_records"))
    )
    papers = get_current_papers(read_table("paper_records")).join(
        paper_ids, "paper_id", "left_semi"
    )
    author_stats = fetch_missing(
        "author",
        distinct_author_ids(papers),
        identify_authors(read_table("author_records")),
    )
    return paper_stats.union(author_stats).union(
        fetch_missing("references", paper_ids, read_table("reference_lists"))
    )


def fetch_reference_lists(
    hits: DataFrame, lookup: Lookup, output_dir: str
) -> DataFrame:
    """Fetch the reference list of every cleaned hit, one request each, and return a summary per run and paper.

    A failed request affects only its paper and is appended to ``failures.jsonl``. The first response for a
    paper is stored in full in the ``reference_lists`` table and is never overwritten. ``status`` is
    ``failed`` if all of a paper's requests in the run failed, and otherwise ``found`` or ``unknown``.
    """
    numbered = number_rows(filter_hits_with_id(hits), ["run_id"], hit_order(), "place")
    requests = numbered.select(
        "run_id",
        (F.col("place") - 1).alias("batch_no"),
        F.array("paper_id").alias("ids"),
    )
    is_remote = isinstance(lookup, RemoteLookup)
    responses = (
        run_lookups(requests, lookup, f"{output_dir}/lists.jsonl")
        if is_remote
        else materialize(lookup(requests))
    )
    responses = responses.withColumnRenamed("requested_id", "paper_id")
    failures = responses.filter(~F.col("ok")).select(
        *RUN_PAPER_KEYS, F.col("batch_no").alias("request_no"), "error_text"
    )
    sinks.append_json_lines(failures, f"{output_dir}/failures.jsonl")

    item_cols = ("record.data_items", "record.reference_items")
    is_found = F.col("record").isNotNull()
    payload = F.col("answer") if "answer" in responses.columns else F.to_json("record")
    store = get_reference_store(hits.sparkSession, output_dir)
    first_responses = first_large_per_group(
        responses.filter(is_found), ["paper_id"], ["run_id", "batch_no"]
    )
    store.append(
        first_responses.join(store.read(), "paper_id", "left_anti")
        .select("*", *item_cols)
        .withColumn("answer", payload)
    )

    # The aggregation sorts its input, so reduce the reference lists to their years first.
    found_years = F.when(is_found, F.coalesce(reference_years(), F.array())).alias(
        "years"
    )
    outcomes = responses.select("*", *item_cols).select(
        *RUN_PAPER_KEYS, "ok", found_years
    )
    papers = outcomes.groupBy(*RUN_PAPER_KEYS).agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("ok")).alias("failed_requests"),
        F.max("years").alias("years"),
    )
    years = F.col("years")
    all_failed = F.col("failed_requests") == F.col("requests")
    return attach(
        papers, get_first_hits(hits).select(*RUN_PAPER_KEYS, "year"), RUN_PAPER_KEYS
    ).select(
        *papers.drop("years").columns,
        F.when(all_failed, "failed")
        .when(years.isNull(), "unknown")
        .otherwise("found")
        .alias("status"),
        F.array_size(years).cast("bigint").alias("dated_references"),
        latest_cited_year(years, F.col("year")).alias("max_cited_year"),
    )


def get_reference_store(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table written by :func:`fetch_reference_lists`, with each full JSON response in ``answer``."""
    return AppendOnlyTable(
        spark,
        f"{output_dir}/reference_lists",
        f"{TABLES['reference_lists'].schema}, answer STRING",
    )


def _summarize_responses(responses: DataFrame) -> DataFrame:
    return responses.groupBy("endpoint").agg(
        F.count("*").alias("requested"),
        F.count("record").alias("found"),
        F.count_if(~F.col("ok")).alias("failed"),
    )
