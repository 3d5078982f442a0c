"""Schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVED_SEARCHES = """
    search_id BIGINT, review_name STRING, search_mode STRING, query_text STRING, year_range STRING,
    fields_of_study STRING, publication_types STRING, page_size INT"""

PAPER_CORPUS = """
    paper_id STRING, title STRING, abstract STRING, pub_year INT, publication_date STRING,
    publication_types ARRAY<STRING>, fields_of_study ARRAY<STRING>, influential_citation_count BIGINT"""

SEARCH_PAGES = "run_id BIGINT, file_name STRING, search_id BIGINT, landed_at TIMESTAMP, page_json STRING"

HIT_ROWS = """
    hit_id BIGINT, run_id BIGINT, search_mode STRING, paper_id STRING, title STRING,
    publication_date STRING, pub_year STRING, publication_types STRING, fields_of_study STRING,
    influential_citation_count STRING, doi STRING, abstract STRING, references_pages STRING"""

PAPER_AUTHORS = (
    "authors ARRAY<STRUCT<author_id STRING, author STRUCT<author_id STRING>>>"
)
PAPER_FIELDS = f"""
    paper_id STRING, paper STRUCT<paper_id STRING>, title STRING, abstract STRING, pub_year INT,
    publication_date STRING, external_ids STRING, is_open_access BOOLEAN,
    open_access_pdf STRUCT<url STRING>, journal STRUCT<journal_name STRING, pages STRING>,
    reference_count BIGINT, citation_count BIGINT, {PAPER_AUTHORS}"""
PAPER_RECORDS = f"record_seq BIGINT, fetched_at TIMESTAMP, {PAPER_FIELDS}"

AUTHOR_FIELDS = (
    "author_id STRING, author STRUCT<author_id STRING>, author_name STRING, h_index INT"
)
AUTHOR_RECORDS = f"record_seq BIGINT, fetched_at TIMESTAMP, {AUTHOR_FIELDS}"

_CITED_ITEMS = (
    "ARRAY<STRUCT<cited_paper STRUCT<paper_id STRING, pub_year INT>, pub_year INT>>"
)
REFERENCE_FIELDS = f"data_items {_CITED_ITEMS}, reference_items {_CITED_ITEMS}"
REFERENCE_LISTS = f"paper_id STRING, {REFERENCE_FIELDS}"

LOOKUP_CALLS = """
    call_id BIGINT, run_id BIGINT, endpoint STRING, request_no BIGINT, attempt INT, http_status INT,
    called_at TIMESTAMP"""

MANIFEST_ROWS = (
    "row_idx BIGINT, paper_id STRING, open_access_pdf_url STRING, title STRING"
)

FETCH_RESPONSES = """
    url STRING, fetcher INT, attempt INT, fetched_at TIMESTAMP, http_status INT, content_type STRING,
    payload BINARY, error_text STRING"""

STORED_PDFS = "file_name STRING, modified_at TIMESTAMP, payload BINARY"

TEI_FILES = "file_path STRING, modified_at TIMESTAMP, payload BINARY"

CONVERTER_RESPONSES = """
    pdf_sha256 STRING, attempt INT, answered_at TIMESTAMP, http_status INT, payload BINARY, error_text STRING"""

# The same records with the metadata service's field names. The field order matches the schemas above,
# so a cast renames them. ``externalIds`` has arbitrary keys and is kept as a raw JSON string.
SERVICE_PAPER_AUTHORS = (
    "authors ARRAY<STRUCT<authorId STRING, author STRUCT<authorId STRING>>>"
)
SERVICE_PAPER = f"""
    paperId STRING, paper STRUCT<paperId STRING>, title STRING, abstract STRING, year INT,
    publicationDate STRING, externalIds STRING, isOpenAccess BOOLEAN,
    openAccessPdf STRUCT<url STRING>, journal STRUCT<name STRING, pages STRING>,
    referenceCount BIGINT, citationCount BIGINT, {SERVICE_PAPER_AUTHORS}"""

SERVICE_AUTHOR = (
    "authorId STRING, author STRUCT<authorId STRING>, name STRING, hIndex INT"
)

_SERVICE_CITED_ITEMS = (
    "ARRAY<STRUCT<citedPaper STRUCT<paperId STRING, year INT>, year INT>>"
)
SERVICE_REFERENCES = f"data {_SERVICE_CITED_ITEMS}, `references` {_SERVICE_CITED_ITEMS}"

# Schema of a search configuration file.
SEARCH_CONFIG = """
    review STRING, mode STRING, query STRING, year STRING, fieldsOfStudy STRING, publicationTypes STRING,
    `limit` INT"""


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )
