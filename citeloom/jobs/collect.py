"""Collect stage: process landed search result pages into merged hits, hit tables and ledgers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.ledgers import (
    MODE_LEDGER_FIELDS,
    mode_ledgers,
    build_run_ledgers,
)
from citeloom.operators.pages import (
    HARVEST_KEYS,
    HIT_FIELDS,
    MERGED_FILE_TEMPLATE,
    number_chain_hits,
    flatten_hits,
    merged_json_lines,
    parse_pages,
    truncate_page_chain,
)
from citeloom.sources.sinks import GroupFileWriter, mode_file_name
from citeloom.workspace import materialize


class Harvests(NamedTuple):
    """Summaries of the pages in each valid pagination chain, and the numbered hits on those pages."""

    chain: DataFrame
    hits: DataFrame


def run_collection(
    files: DataFrame, searches: DataFrame, raw_dir: str, csv_dir: str, log_dir: str
) -> DataFrame:
    """Overwrite each run's hits and ledgers for both search modes, then write and return the harvest ledgers."""
    harvests = read_harvests(files)
    raw_writer, csv_writer, log_writer = (
        reset_run_files(path, harvests.chain) for path in (raw_dir, csv_dir, log_dir)
    )
    write_hits(harvests, raw_writer, csv_writer)
    ledgers = materialize(
        build_run_ledgers(write_mode_ledgers(harvests.chain, searches, log_writer))
    )
    log_writer.add_json(
        ledgers.withColumn("file", F.lit("harvest_ledger.json")),
        ledgers.drop("run_id").columns,
    )
    return ledgers


def reset_run_files(output_dir: str, chain: DataFrame) -> GroupFileWriter:
    """Reset the output of the runs in ``chain`` and return a writer for ``output_dir``.

    This prevents stale files when a rerun omits a search mode.
    """
    return GroupFileWriter(output_dir, chain, ["run_id"])


def read_page_summaries(files: DataFrame) -> DataFrame:
    """Materialize page summaries, a few bytes each, and return those in a valid pagination chain."""
    return truncate_page_chain(materialize(parse_pages(files).drop("data")))


def read_harvests(files: DataFrame) -> Harvests:
    """Parse each page once into a materialized hit table, using each page's first row as its summary."""
    hits = materialize(
        flatten_hits(parse_pages(files), keep_empty=True).withColumn(
            "raw_hit", F.to_json("raw_hit")
        )
    )
    pages = hits.filter(F.coalesce("item_no", F.lit(1)) == 1).drop(
        "item_no", "raw_hit", *HIT_FIELDS
    )
    chain = materialize(truncate_page_chain(pages))
    return Harvests(chain, number_chain_hits(hits, chain))


def write_hits(
    harvests: Harvests, raw_writer: GroupFileWriter, csv_writer: GroupFileWriter
) -> None:
    """Write the merged raw JSON and the hit CSV for every harvest, including those with no hits."""
    hit_counts = materialize(
        harvests.chain.groupBy(*HARVEST_KEYS).agg(F.sum("hits").alias("hits"))
    )
    lines = merged_json_lines(harvests.hits, hit_counts)
    raw_writer.add_lines(
        lines.withColumn(
            "file", mode_file_name(F.col("search_mode"), MERGED_FILE_TEMPLATE)
        ),
        ["hit_no"],
    )
    csv_writer.add_hit_tables(
        harvests.hits,
        ["hit_no"],
        hit_counts.filter("hits = 0").withColumnRenamed("search_mode", "mode"),
    )


def write_mode_ledgers(
    chain: DataFrame, searches: DataFrame, log_writer: GroupFileWriter
) -> DataFrame:
    """Write and return the ledger for each harvest."""
    ledgers = materialize(mode_ledgers(chain, searches))
    ledger_files = ledgers.withColumn(
        "file", mode_file_name(F.col("search_mode"), "ledger_%s.json")
    )
    log_writer.add_json(ledger_files, MODE_LEDGER_FIELDS)
    return ledgers
