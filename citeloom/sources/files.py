"""Readers that load the raw files of a review into the tables defined in ``schemas``.

A ``run_id=N`` or ``search_id=N`` partition folder in a file's path identifies its run or search. Files
outside such folders default to run 0, with search id 1 for the broad search and 2 for the precise search.
"""

import csv
from collections.abc import Callable, Mapping, Sequence
from glob import has_magic
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.functions.arrays import let
from citeloom.functions.documents import base_name, relativize_path
from citeloom.functions.json_values import parse_json_record
from citeloom.functions.text import WHITE_SPACE, regexp_extract_or_null
from citeloom.operators.hits import CANONICAL_CELLS, ENTERED_COLUMN_TYPES
from citeloom.operators.pages import PAGE_FILE_PATTERN
from citeloom.operators.skew import attach, number_rows, running_total
from citeloom.operators.tei.discovery import select_inputs
from citeloom.sources import filesystem, schemas
from citeloom.sources.csv_records import scan_records
from citeloom.sources.folders import to_absolute_path, list_files, read_payloads
from citeloom.sources.sinks import CSV_OPTIONS
from citeloom.workspace import frees_intermediates, materialize, materialize_lookup

# Accepted header aliases for each column; the first alias present in a file is used.
_HIT_HEADERS = {
    "paper_id": ["paperId"],
    "title": ["title"],
    "publication_date": ["publication_date", "publicationDate"],
    "pub_year": ["year"],
    "publication_types": ["publication_types", "publicationTypes"],
    "fields_of_study": ["fields_of_study", "fieldsOfStudy"],
    "influential_citation_count": [
        "influential_citation_count",
        "influentialCitationCount",
    ],
    "doi": ["doi"],
    "abstract": ["abstract"],
    "references_pages": ["references_pages"],
    **{name: [name] for name in ENTERED_COLUMN_TYPES},
}
_MANIFEST_HEADERS = {
    "paper_id": ["paperId", "paper_id"],
    "open_access_pdf_url": ["open_access_pdf_url"],
    "title": ["title"],
}
_REQUIRED_MANIFEST_COLUMNS = ("paper_id", "open_access_pdf_url")

_HIT_FILE_PATTERN = r"[/=](precise|broad)\.csv(?![^/])"
_HEADER_STRIP_CHARS = WHITE_SPACE + "\N{ZERO WIDTH NO-BREAK SPACE}"


def scan_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the search result pages under ``folder``."""
    pages = list_files(spark, [folder]).filter(
        base_name(F.col("file_path")).rlike(PAGE_FILE_PATTERN)
    )
    return as_search_pages(read_payloads(pages))


def as_search_pages(files: DataFrame) -> DataFrame:
    """Convert files to result pages. Invalid UTF-8 yields an empty, hence unreadable, page. Supports streaming."""
    path = F.col("file_path")
    return files.select(
        _extract_run_id(path),
        base_name(path).alias("file_name"),
        _extract_search_id(
            path, F.when(base_name(path).startswith("broad"), 1).otherwise(2)
        ),
        F.col("modified_at").alias("landed_at"),
        F.coalesce(
            F.try_validate_utf8(F.col("payload").cast("string")), F.lit("")
        ).alias("page_json"),
    )


def scan_search_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read one saved search per JSON file under ``folder``. Searches without an id are numbered in path order."""
    configs = spark.read.schema(schemas.SEARCH_CONFIG).json(
        folder,
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
        mode="FAILFAST",
    )
    numbered = number_rows(
        configs.select("*", "_metadata.file_path"), [], ["file_path"], "place"
    )
    return numbered.select(
        _extract_search_id(F.col("file_path"), F.col("place")),
        F.col("review").alias("review_name"),
        F.upper("mode").alias("search_mode"),
        F.coalesce("query", F.lit("")).alias("query_text"),
        F.col("year").alias("year_range"),
        F.col("fieldsOfStudy").alias("fields_of_study"),
        F.col("publicationTypes").alias("publication_types"),
        F.col("limit").alias("page_size"),
    )


def scan_hits_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``precise.csv`` and ``broad.csv`` under ``folder`` as strings, unioned by column name."""
    path = F.col("file_path")

    def select_columns(source_columns: Mapping[str, Column]) -> list[Column]:
        canonical_names = [
            name
            for name in ("publication_types", "fields_of_study")
            if name in source_columns
        ]
        return [
            *_resolve_columns(source_columns, _HIT_HEADERS),
            F.lit(canonical_names).cast("array<string>").alias(CANONICAL_CELLS),
        ]

    file_columns = _extract_run_id(path), F.upper(
        regexp_extract_or_null(path, _HIT_FILE_PATTERN)
    ).alias("search_mode")
    return _read_csv_by_header(
        spark, folder, select_columns, _HIT_FILE_PATTERN, file_columns
    ).withColumnRenamed("record_no", "hit_id")


def scan_paper_log(spark: SparkSession, path: str) -> DataFrame:
    """Read paper records from the metadata service's raw JSON Lines output, numbered in log order."""
    return _scan_service_log(spark, path, schemas.SERVICE_PAPER, schemas.PAPER_FIELDS)


def scan_author_log(spark: SparkSession, path: str) -> DataFrame:
    """Read author records from the metadata service's raw JSON Lines output, numbered in log order."""
    return _scan_service_log(spark, path, schemas.SERVICE_AUTHOR, schemas.AUTHOR_FIELDS)


def reference_file_name(paper_id: Column) -> Column:
    """Build the name of a paper's references file, with the id percent-encoded."""
    return F.format_string(
        "references_%s.json",
        F.replace(F.url_encode(paper_id), F.lit("+"), F.lit("%20")),
    )


def scan_reference_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :func:`reference_file_name` files under ``folder``, in either layout. Unencoded ids are accepted."""
    raw_id = regexp_extract_or_null(
        base_name(F.col("file_path")), r"(?s)\Areferences_(.*)\.json\z"
    )
    files = read_payloads(list_files(spark, [folder]).filter(raw_id.isNotNull()))
    paper_id = F.coalesce(
        F.try_url_decode(F.replace(raw_id, F.lit("+"), F.lit("%2B"))), raw_id
    )
    reference_lists = parse_json_record(
        F.col("payload").cast("string"),
        schemas.SERVICE_REFERENCES,
        schemas.REFERENCE_FIELDS,
    )
    return files.select(
        paper_id.alias("paper_id"), reference_lists.alias("lists")
    ).select("paper_id", "lists.*")


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a download manifest, as Parquet if the path ends in ``.parquet`` and otherwise as CSV.

    Raises:
        InputError: If the id or URL column is missing. The title column is optional.
    """

    def select_columns(source_columns: Mapping[str, Column]) -> list[Column]:
        for name in _REQUIRED_MANIFEST_COLUMNS:
            if not source_columns.keys() & _MANIFEST_HEADERS[name]:
                raise InputError(
                    f"The manifest {path} has no column {_MANIFEST_HEADERS[name][0]}."
                )
        return _resolve_columns(source_columns, _MANIFEST_HEADERS)

    _require_path(spark, path)
    if not path.rstrip("/").lower().endswith(".parquet"):
        csv_df = _read_csv_by_header(spark, path, select_columns)
        return csv_df.select((F.col("record_no") - 1).alias("row_idx"), "*").drop(
            "record_no"
        )
    parquet_df = spark.read.parquet(path)
    source_columns = {
        name.strip(_HEADER_STRIP_CHARS): parquet_df[f"`{name}`"]
        for name in parquet_df.columns
    }
    if "row_idx" in source_columns:
        return parquet_df.select(
            source_columns["row_idx"].cast("bigint").alias("row_idx"),
            *select_columns(source_columns),
        )
    return _number_in_source_order(
        parquet_df.select(*_source_position(), *select_columns(source_columns)),
        "row_idx",
        first=0,
    )


def scan_pdf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a download folder, non-recursively."""
    files = read_payloads(list_files(spark, [folder], max_depth=1))
    return files.select(
        base_name(F.col("file_path")).alias("file_name"), "modified_at", "payload"
    )


def scan_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively, with paths relative to it."""
    relative_path = relativize_path(F.col("file_path"), to_absolute_path(spark, folder))
    return read_payloads(list_files(spark, [folder])).withColumn(
        "file_path", relative_path
    )


def scan_documents(
    spark: SparkSession, inputs: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Read the distinct documents matched by the given files, globs and folders. No other files are opened.

    Raises:
        InputError: If no documents match.
    """
    inputs = [to_absolute_path(spark, path) for path in inputs]
    roots = [
        "/".join(takewhile(lambda part: not has_magic(part), path.split("/"))) or "/"
        for path in inputs
    ]
    glob_depth = max(
        (path.count("/") - root.count("/") for path, root in zip(inputs, roots)),
        default=0,
    )
    is_unbounded = recursive or any("**/" in path for path in inputs)
    listing = list_files(
        spark, sorted(set(roots)), None if is_unbounded else glob_depth + 1
    )
    return read_payloads(select_inputs(listing, inputs, recursive))


def _scan_service_log(
    spark: SparkSession, path: str, service_schema: str, fields: str
) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True)
    fetched_at = F.col("_metadata.file_modification_time").alias("fetched_at")
    record = parse_json_record(F.col("value"), service_schema, fields).alias("record")
    records = lines.select(*_source_position(), fetched_at, record)
    return _number_in_source_order(records, "record_seq", first=1).select(
        "record_seq", "fetched_at", "record.*"
    )


@frees_intermediates
def _read_csv_by_header(
    spark: SparkSession,
    path: str,
    pick: Callable[[Mapping[str, Column]], list[Column]],
    path_pattern: str = "",
    of_file: Sequence[Column] = (),
) -> DataFrame:
    """Read CSV data rows with ``record_no``, the path-derived ``of_file`` columns and the columns ``pick`` selects.

    Spark's reader would apply one file's header to all files by position, but hand-edited files have different
    headers. Cells are therefore parsed by position, and each row is joined to its own file's header. Only the
    distinct headers are collected to the driver.
    """
    _require_path(spark, path)
    records = scan_records(spark, path, path_pattern, of_file)
    headers = [
        row.header
        for row in records.filter("is_header").select("header").distinct().collect()
    ]
    if not headers:
        raise InputError(f"{path} has no rows in any of the expected CSV files.")

    def parse_with_header(header: str) -> Column:
        column_names = _parse_header(header)
        schema = ", ".join(f"cell_{index} STRING" for index in range(len(column_names)))

        def select_by_name(cells: Column) -> Column:
            return F.struct(
                *pick(
                    {
                        name: cells[f"cell_{column_names.index(name)}"]
                        for name in column_names
                    }
                )
            )

        return F.when(
            F.col("header") == header,
            let(F.from_csv("text", schema, CSV_OPTIONS), select_by_name),
        )

    data_rows = records.filter(~F.col("is_header"))
    file_column_names = records.select(*of_file).columns
    return materialize(
        data_rows.select(
            "record_no",
            *file_column_names,
            F.inline(F.array(F.coalesce(*map(parse_with_header, headers)))),
        )
    )


def _parse_header(header: str) -> list[str]:
    return [
        name.strip(_HEADER_STRIP_CHARS)
        for name in next(csv.reader([header.lstrip(_HEADER_STRIP_CHARS) or " "]))
    ]


def _resolve_columns(
    source_columns: Mapping[str, Column], header_aliases: Mapping[str, Sequence[str]]
) -> list[Column]:
    def resolve_column(aliases: Sequence[str]) -> Column:
        return next(
            (source_columns[name] for name in aliases if name in source_columns),
            F.lit(None),
        )

    return [
        resolve_column(aliases).cast("string").alias(column)
        for column, aliases in header_aliases.items()
    ]


def _source_position() -> list[Column]:
    """Return columns identifying a row's file split, and a ``line`` id that is consecutive within that split."""
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line"),
    ]


def _number_in_source_order(df: DataFrame, output_column: str, first: int) -> DataFrame:
    """Number rows by their :func:`_source_position`, using cumulative split row counts to avoid sorting the rows.

    The input is materialized first, because ``line`` is only meaningful within one scan.
    """
    materialized = materialize(df)
    split_keys = ["file_path", "block_start"]
    splits = materialize(
        materialized.groupBy(*split_keys).agg(
            F.count("*").alias("lines"), F.max("line").alias("last_line")
        )
    )
    cumulative_counts = running_total(
        splits, [], split_keys, F.col("lines"), "lines_so_far"
    )
    offsets = materialize(
        cumulative_counts.select(
            *split_keys, (F.col("lines_so_far") - F.col("last_line")).alias("shift")
        )
    )
    row_number = F.col("line") + F.col("shift") + (first - 1)
    return attach(materialized, offsets, split_keys, "inner").select(
        row_number.alias(output_column), *df.drop(*split_keys, "line").columns
    )


def _extract_run_id(path: Column) -> Column:
    return F.coalesce(_extract_partition_value(path, "run_id"), F.lit(0)).alias(
        "run_id"
    )


def _extract_search_id(path: Column, default: Column) -> Column:
    return F.coalesce(_extract_partition_value(path, "search_id"), default).alias(
        "search_id"
    )


def _extract_partition_value(path: Column, key: str) -> Column:
    return regexp_extract_or_null(path, rf"\A.*/{key}=(-?[0-9]+)/").try_cast("bigint")


def _require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"{path} does not exist.")
