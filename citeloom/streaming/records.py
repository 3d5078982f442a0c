"""Incrementally update current-state tables from the lookup logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators import records
from citeloom.operators.authors import (
    explode_bylines,
    merge_ratings,
    join_author_ratings,
)
from citeloom.sources.keyed import KeyedTable
from citeloom.streaming.feeds import drain, drain_into_keyed_table
from citeloom.workspace import materialize, release

_latest_paper = partial(records.latest_record_per_key, key="paper_id")
_latest_author = partial(records.latest_record_per_key, key="author_id")


def load_current_papers(paper_log: DataFrame, state_dir: str) -> KeyedTable:
    """Upsert the latest full record for each paper."""
    return drain_into_keyed_table(
        records.identify_papers(paper_log), state_dir, ["paper_id"], _latest_paper
    )


def load_current_authors(author_log: DataFrame, state_dir: str) -> KeyedTable:
    """Upsert the latest full record for each author."""
    return drain_into_keyed_table(
        records.identify_authors(author_log), state_dir, ["author_id"], _latest_author
    )


def load_paper_fields(paper_log: DataFrame, state_dir: str) -> KeyedTable:
    """Upsert the best known value of each paper field. Read the values with ``records.extract_field_values``."""
    return drain_into_keyed_table(
        records.extract_field_updates(paper_log),
        state_dir,
        ["paper_id"],
        records.merge_field_updates,
    )


def track_hindexes(
    author_log: DataFrame, papers: DataFrame, state_dir: str
) -> DataFrame:
    """Maintain the h-index list and mean for the current ``papers``, updating those with new author records.

    Each paper's row tracks which record supplied each author's h-index, so a micro-batch needs only its own authors'
    byline entries. These are stored once, sharded by author, and rebuilt only if the bylines in ``papers`` change.
    """
    spark = papers.sparkSession
    author_updates = records.identify_authors(author_log).select(
        "author_id", "record_seq", "h_index"
    )
    checksum = papers.agg(F.bit_xor(F.xxhash64("paper_id", "authors"))).first()[0]
    bylines = explode_bylines(papers).withColumn(
        "checksum", F.lit(checksum).cast("bigint")
    )
    author_table = KeyedTable(
        spark,
        f"{state_dir}/authors",
        author_updates.schema,
        ["author_id"],
        _latest_author,
    )
    byline_table = KeyedTable(
        spark, f"{state_dir}/bylines", bylines.schema, ["author_id"]
    )
    paper_hindexes = merge_ratings(
        join_author_ratings(bylines, author_table.read()).unionByName(
            papers.select("paper_id"), True
        )
    )
    hindex_table = KeyedTable(
        spark, f"{state_dir}/table", paper_hindexes.schema, ["paper_id"], merge_ratings
    )
    if byline_table.read().select("checksum").first() != (checksum,):
        hindex_table.replace(paper_hindexes)
        byline_table.replace(bylines)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        latest_authors = materialize(_latest_author(batch))
        author_table.upsert(latest_authors)
        hindex_table.upsert(
            merge_ratings(
                join_author_ratings(
                    byline_table.read_near(latest_authors), latest_authors
                )
            )
        )
        release(latest_authors)

    drain(author_updates, state_dir, process_batch)
    return hindex_table.read().drop("ratings")
