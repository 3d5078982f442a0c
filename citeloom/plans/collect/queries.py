"""Queries for harvest ingestion, audit ledgers and the end-to-end review funnel."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs import collect
from citeloom.jobs.review import run_review
from citeloom.operators import pages
from citeloom.operators.ledgers import MODE_LEDGER_FIELDS, compare_harvests
from citeloom.sources.tables import load_table
from citeloom.workspace import new_temp_path, materialize


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each result page as good, failed or unreadable, and as part of its pagination chain or stale."""
    parsed = pages.parse_pages(load_table(spark, data_dir, "search_pages"))
    summary = parsed.select(
        *pages.PAGE_KEYS, "page_kind", "http_status", "error_text", "hits", "has_token"
    )
    return pages.mark_page_chain(materialize(summary))


def collect_search_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each harvest's numbered hits, excluding stale pages, and write them as raw JSON and CSV."""
    output_dir = output_dir or new_temp_path(spark, "collect")
    harvests = collect.read_harvests(load_table(spark, data_dir, "search_pages"))
    raw_output, csv_output = (
        collect.reset_run_files(f"{output_dir}/{name}", harvests.chain)
        for name in ("raw", "hits")
    )
    collect.write_hits(harvests, raw_output, csv_output)
    return harvests.hits.select("run_id", "mode", "hit_no", *pages.HIT_FIELDS)


def mode_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each harvest's audit ledger: search, page files, error note and hit count."""
    output_dir = output_dir or new_temp_path(spark, "collect")
    page_summaries = collect.read_page_summaries(
        load_table(spark, data_dir, "search_pages")
    )
    log_output = collect.reset_run_files(f"{output_dir}/logs", page_summaries)
    ledgers = collect.write_mode_ledgers(
        page_summaries, load_table(spark, data_dir, "saved_searches"), log_output
    )
    return ledgers.select("run_id", *MODE_LEDGER_FIELDS)


def collect_harvest_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full collect stage and return one ledger per run, covering both modes."""
    output_dir = output_dir or new_temp_path(spark, "collect")
    ledgers = collect.run_collection(
        load_table(spark, data_dir, "search_pages"),
        load_table(spark, data_dir, "saved_searches"),
        raw_dir=f"{output_dir}/raw",
        csv_dir=f"{output_dir}/hits",
        log_dir=f"{output_dir}/logs",
    )
    return ledgers.drop("mode_ledgers")


def harvest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each harvest with earlier harvests of the same search, reporting added, dropped and new papers."""
    return compare_harvests(
        *collect.read_harvests(load_table(spark, data_dir, "search_pages"))
    )


def run_review_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all four stages and return each run's funnel from hits to full texts."""
    return run_review(spark, data_dir, output_dir or new_temp_path(spark, "review"))
