"""Queries for TEI conversion and text cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions import text
from citeloom.functions.documents import is_xml_path, size_bytes, replace_suffix
from citeloom.jobs.convert import run_conversion
from citeloom.operators.conversion import Converter, recorded_converter
from citeloom.operators.corpus import select_best_texts
from citeloom.operators.manifest import build_download_tasks, validate_rows
from citeloom.operators.records import get_current_papers
from citeloom.operators.search_reports import match_full_texts
from citeloom.operators.tei import bibliography
from citeloom.sources.sinks import create_overwrite_writer
from citeloom.sources.tables import load_table, load_text_table
from citeloom.workspace import new_temp_path

EXTRAS = {}


def convert_pdfs_to_tei(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    converter: Converter | None = None,
) -> DataFrame:
    """Convert stored PDFs to TEI and return each outcome: converted, failed or skipped (TEI already exists).

    Recorded responses are replayed unless ``converter`` is provided.
    """
    return run_conversion(
        load_table(spark, data_dir, "stored_pdfs"),
        converter
        or recorded_converter(load_table(spark, data_dir, "converter_responses")),
        output_dir or new_temp_path(spark, "convert"),
        existing=load_table(spark, data_dir, "tei_files"),
    )


def strip_citation_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove citation markers from each paper's abstract and count them by type."""
    abstract = F.col("abstract")
    cleaned = load_table(spark, data_dir, "paper_corpus").select(
        "paper_id",
        text.strip_citations(abstract).alias("text"),
        text.count_numeric_citations(abstract).alias("numeric_markers"),
        text.count_author_year_citations(abstract).alias("author_year_markers"),
    )
    return cleaned.fillna(0)
