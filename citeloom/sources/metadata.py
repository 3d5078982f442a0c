"""Append lookup responses to the three metadata tables in a data directory."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.skew import number_rows
from citeloom.sources import filesystem, schemas
from citeloom.sources.schemas import empty_table
from citeloom.sources.sinks import create_append_writer
from citeloom.sources.tables import TABLES, load_table, table_path

# Responses are mostly free text and hexadecimal IDs, which the default codec compresses poorly.
RESPONSE_CODEC = "zstd"


class Endpoint(NamedTuple):
    """An endpoint's target table, API response schema and stored record schema."""

    table: str
    answer_schema: str
    record_schema: str


# Listed in the order a run calls them.
ENDPOINTS = {
    "paper": Endpoint("paper_records", schemas.SERVICE_PAPER, schemas.PAPER_FIELDS),
    "author": Endpoint("author_records", schemas.SERVICE_AUTHOR, schemas.AUTHOR_FIELDS),
    "references": Endpoint(
        "reference_lists", schemas.SERVICE_REFERENCES, schemas.REFERENCE_FIELDS
    ),
}


def load_appendable_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a table for appending, first converting it to Parquet if it exists only as raw files.

    Appended Parquet files would otherwise shadow the raw files. The copy is written to a temporary path and
    renamed once complete. The raw files are left unchanged.
    """
    existing_path = table_path(spark, data_dir, table_name)
    parquet_path = f"{data_dir}/{table_name}.parquet"
    if existing_path is None:
        return empty_table(spark, TABLES[table_name].schema)
    if existing_path != parquet_path:
        temp_path = f"{parquet_path}-{uuid.uuid4().hex}"
        load_table(spark, data_dir, table_name).write.parquet(temp_path)
        filesystem.rename(spark, temp_path, parquet_path)
    return load_table(spark, data_dir, table_name)


def append_records(responses: DataFrame, data_dir: str, table_name: str) -> None:
    """Append the ``record`` and ``fetched_at`` of each distinct ``requested_id`` to the paper or author log."""
    log = load_appendable_table(responses.sparkSession, data_dir, table_name)
    last_seq = log.agg(F.max("record_seq")).first()[0] or 0
    numbered = number_rows(
        responses.filter(F.col("record").isNotNull()), [], ["requested_id"], "place"
    )
    record = F.col("record").withField("record_seq", F.col("place") + last_seq)
    records = numbered.select(
        record.withField("fetched_at", F.col("fetched_at")).alias("record")
    ).select("record.*")
    create_append_writer(records.to(log.schema)).parquet(
        f"{data_dir}/{table_name}.parquet", compression=RESPONSE_CODEC
    )


def append_reference_lists(responses: DataFrame, data_dir: str) -> None:
    """Append the ``record`` of each distinct ``requested_id`` that has no stored reference list yet."""
    existing_lists = load_appendable_table(
        responses.sparkSession, data_dir, "reference_lists"
    )
    fetched_lists = responses.filter(F.col("record").isNotNull()).select(
        F.col("requested_id").alias("paper_id"),
        "record.data_items",
        "record.reference_items",
    )
    new_lists = fetched_lists.join(existing_lists, "paper_id", "left_anti")
    create_append_writer(new_lists).parquet(
        f"{data_dir}/reference_lists.parquet", compression=RESPONSE_CODEC
    )
