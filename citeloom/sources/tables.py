"""Load a review's input tables from a data directory, each stored as Parquet or as raw source files."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom.errors import InputError
from citeloom.operators.hits import ENTERED_COLUMN_TYPES
from citeloom.session import configure
from citeloom.sources import files, filesystem, schemas


class _TableSpec(NamedTuple):
    schema: str
    raw_name: str | None = None
    read_raw: Callable[[SparkSession, str], DataFrame] | None = None
    optional_columns: Sequence[str] = ()


TABLES = {
    "saved_searches": _TableSpec(
        schemas.SAVED_SEARCHES, "searches", files.scan_search_configs
    ),
    "paper_corpus": _TableSpec(schemas.PAPER_CORPUS),
    "search_pages": _TableSpec(schemas.SEARCH_PAGES, "pages", files.scan_page_files),
    "hit_rows": _TableSpec(
        schemas.HIT_ROWS, "hits", files.scan_hits_csv, tuple(ENTERED_COLUMN_TYPES)
    ),
    "paper_records": _TableSpec(
        schemas.PAPER_RECORDS, "papers.jsonl", files.scan_paper_log
    ),
    "author_records": _TableSpec(
        schemas.AUTHOR_RECORDS, "authors.jsonl", files.scan_author_log
    ),
    "reference_lists": _TableSpec(
        schemas.REFERENCE_LISTS, "references", files.scan_reference_files
    ),
    "lookup_calls": _TableSpec(schemas.LOOKUP_CALLS),
    "manifest_rows": _TableSpec(
        schemas.MANIFEST_ROWS, "manifest.csv", files.scan_manifest
    ),
    "fetch_responses": _TableSpec(schemas.FETCH_RESPONSES),
    "stored_pdfs": _TableSpec(schemas.STORED_PDFS, "pdfs", files.scan_pdf_folder),
    "tei_files": _TableSpec(schemas.TEI_FILES, "tei", files.scan_file_tree),
    "converter_responses": _TableSpec(schemas.CONVERTER_RESPONSES),
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return ``<data_dir>/<name>.parquet``, falling back to the raw source path, or ``None`` if neither exists."""
    paths = (f"{data_dir}/{file_name}" for file_name in _candidate_file_names(name))
    return next((path for path in paths if filesystem.exists(spark, path)), None)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from its :func:`table_path`. Optional columns present in any file are returned as strings."""
    configure(spark)
    spec = TABLES[name]
    path = table_path(spark, data_dir, name)
    if path is None:
        raise InputError(
            f"{data_dir} has no {' or '.join(_candidate_file_names(name))}."
        )
    if not path.endswith(".parquet"):
        return spec.read_raw(spark, path)
    base_df = spark.read.schema(spec.schema).parquet(path)
    if not spec.optional_columns or not filesystem.get_total_bytes(spark, path):
        return base_df
    optional_fields = [
        field
        for field in spark.read.parquet(path, mergeSchema=True).schema
        if field.name in spec.optional_columns
    ]
    extended_df = spark.read.schema(
        StructType([*base_df.schema, *optional_fields])
    ).parquet(path)
    return extended_df.select(
        *base_df.columns,
        *(extended_df[field.name].cast("string") for field in optional_fields),
    )


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`load_table` for expensive per-row work, such as tokenization.

    A Parquet table with at most half as many input splits as cores is repartitioned across all cores.
    Other tables are returned unchanged.
    """
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_parquet = filesystem.exists(spark, f"{data_dir}/{name}.parquet")
    if is_parquet and 2 * df.rdd.getNumPartitions() <= num_cores:
        return df.repartition(num_cores, df.columns[0])
    return df


def _candidate_file_names(name: str) -> list[str]:
    return [f"{name}.parquet", *filter(None, [TABLES[name].raw_name])]
