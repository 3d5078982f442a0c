"""Download manifest validation, file naming and reconciliation against the PDF and text stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.documents import (
    is_pdf,
    pdf_file_name,
    size_bytes,
    replace_suffix,
    url_origin,
)
from citeloom.functions.text import trim
from citeloom.operators.skew import attach, number_rows

# Rejection reasons, and the placeholders that spreadsheets write for a missing URL.
EMPTY_ID_REASON = "empty paperId"
INVALID_URL_REASON = "missing/invalid URL"
_MISSING_URL_PATTERN = r"(?i)\A(?:nan|none)?\z"


def is_valid_row(paper_id: Column, url: Column) -> Column:
    """Return whether the trimmed paper ID and URL are both present. The result is never null."""
    return ((paper_id != "") & ~url.rlike(_MISSING_URL_PATTERN)).eqNullSafe(True)


def validate_rows(manifest: DataFrame) -> DataFrame:
    """Trim the manifest fields and add a ``verdict`` (valid, rejected or dropped) and a rejection ``reason``."""
    paper_id, url = F.col("paper_id"), F.col("url")
    is_dropped = paper_id.isNull() | url.isNull()
    reason = (
        F.when(is_dropped, None)
        .when(paper_id == "", EMPTY_ID_REASON)
        .when(url.rlike(_MISSING_URL_PATTERN), INVALID_URL_REASON)
    )
    trimmed = manifest.withColumns(
        {"paper_id": trim(paper_id), "url": trim(F.col("open_access_pdf_url"))}
    )
    return trimmed.select(
        "row_idx",
        F.when(reason == EMPTY_ID_REASON, F.format_string("<row-%d>", "row_idx"))
        .otherwise(paper_id)
        .alias("paper_id"),
        url,
        trim(F.col("title")).alias("title"),
        F.when(is_dropped, "dropped")
        .when(reason.isNull(), "valid")
        .otherwise("rejected")
        .alias("verdict"),
        reason.alias("reason"),
    )


def build_download_tasks(validated: DataFrame) -> DataFrame:
    """Return one download task per valid row, with the target ``file_name`` of its PDF."""
    tasks = validated.filter(F.col("verdict") == "valid")
    file_name = pdf_file_name(F.col("title"), F.col("paper_id"))
    return tasks.select("row_idx", "paper_id", "url", file_name.alias("file_name"))


def with_request_headers(tasks: DataFrame) -> DataFrame:
    """Add browser-style ``origin`` and ``referer`` headers. Both are null if the URL has no origin."""
    origin = url_origin(F.col("url"))
    return tasks.withColumns(
        {"origin": origin, "referer": F.concat(origin, F.lit("/"))}
    )


def filled_names(stored_files: DataFrame) -> DataFrame:
    """Return the names of non-empty stored files, using ``size_bytes`` if available to avoid reading payloads."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in stored_files.columns
        else size_bytes(F.col("payload"))
    )
    return stored_files.filter(size > 0).select("file_name")


def mark_stored(tasks: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Add ``already_stored``, which is true if a non-empty file with exactly that name exists."""
    existing_files = filled_names(stored_files).withColumn(
        "already_stored", F.lit(True)
    )
    return attach(tasks, existing_files, ["file_name"]).fillna(
        False, ["already_stored"]
    )


def plan_tasks(tasks: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Add request headers, ``already_stored`` and ``turn``, the task's row number within its file name."""
    return with_request_headers(
        mark_stored(
            number_rows(tasks, ["file_name"], ["row_idx"], "turn"), stored_files
        )
    )


def find_name_collisions(tasks: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Find file names shared by different papers, where only one paper's PDF could be stored."""
    name_stats = tasks.groupBy("file_name").agg(
        F.count("*").alias("tasks"),
        F.count_distinct("paper_id").alias("papers"),
        F.count_distinct("url").alias("urls"),
        F.min("row_idx").alias("first_row_idx"),
        F.min_by("paper_id", "row_idx").alias("first_paper_id"),
    )
    return mark_stored(name_stats.filter(F.col("papers") > 1), stored_files)


def reconcile(tasks: DataFrame, stored_files: DataFrame, texts: DataFrame) -> DataFrame:
    """Determine the ``next_step`` for every PDF name in the manifest, the store or the extracted texts."""
    payload = F.col("payload")
    pdf_state = (
        F.when(is_pdf(payload), "pdf")
        .when(size_bytes(payload) == 0, "empty")
        .otherwise("not_pdf")
    )
    pdf_name = replace_suffix(F.col("file_name"), ".pdf").alias("file_name")
    file_records = (
        tasks.select("file_name", "row_idx")
        .unionByName(
            stored_files.select("file_name", pdf_state.alias("pdf_state")),
            allowMissingColumns=True,
        )
        .unionByName(
            texts.select(pdf_name, "status", (F.col("text") != "").alias("has_text")),
            True,
        )
    )
    next_step = (
        F.when(F.col("tasks") == 0, "orphan")
        .when(F.col("has_text"), "done")
        .when(F.col("pdf_state") != "pdf", "download")
        .when(F.col("tei_count") == 0, "convert")
        .otherwise("reconvert")
    )
    return (
        file_records.groupBy("file_name")
        .agg(
            F.count("row_idx").alias("tasks"),
            F.coalesce(F.max("pdf_state"), F.lit("missing")).alias("pdf_state"),
            F.count("status").alias("tei_count"),
            (F.count_if("has_text") > 0).alias("has_text"),
        )
        .withColumn("next_step", next_step)
    )
