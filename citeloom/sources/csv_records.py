"""Parallel record splitting for CSV files whose cells may contain line breaks.

Spark's reader assigns a multiline CSV file to a single task, because a line alone does not show whether it starts
inside quotes. However, its ending quote state can be computed for both possible starting states. One window
propagates that state within each split, a second one across the splits of each file, and only the lines of
multiline records are grouped. As in spreadsheets, a quote opens a quoted cell only at the start of the cell, and
a record may end in LF, CR or CRLF.

Spark's reader also lists all files in one process and packs only a few dozen into a task. A mounted folder with
many files is therefore listed on the executors, and its small files are read whole, in tasks balanced by size.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.functions.arrays import evaluate_once
from citeloom.functions.documents import relativize_path
from citeloom.operators.skew import attach, running_total
from citeloom.sources.folders import (
    has_more_entries_than,
    list_files,
    mounted_path,
    read_payloads,
)
from citeloom.workspace import materialize, materialize_lookup, materialize_with_metrics

_SPLIT_KEYS = ["file_path", "block_start"]
_QUOTED_CELL_TAIL = r'(?:[^"]++|"")*+"'
_CELL = rf'(?:"{_QUOTED_CELL_TAIL}|(?!"))[^,]*+'
_ENDS_UNQUOTED_FROM_OUTSIDE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_ENDS_UNQUOTED_FROM_INSIDE = rf"\A{_QUOTED_CELL_TAIL}[^,]*+(?:,{_CELL})*+\z"
_CELL_IN_FILE = rf'(?:"{_QUOTED_CELL_TAIL}|(?!"))[^,\r\n]*+'
_RECORD = rf"{_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+"
_RECORD_OR_UNTERMINATED_TAIL = rf"(?=[^\r\n])(?:{_RECORD}(?![^\r\n])|(?s:.++))"

_DISTRIBUTED_LISTING_THRESHOLD = 256
_WHOLE_FILE_BYTES = 4 * 1024 * 1024
# Paths that Spark's reader skips as hidden, and paths that it decompresses.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))|\._COPYING_(?:/|\z)"
_COMPRESSED_PATH_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def scan_records(
    spark: SparkSession,
    path: str,
    path_pattern: str = "",
    of_file: Sequence[Column] = (),
) -> DataFrame:
    """Read records from the CSV files at ``path`` that match the regex ``path_pattern``, skipping blank lines.

    Each record has its ``file_path``, the ``of_file`` columns derived from that path, the file's ``header``, its
    raw ``text`` and an ``is_header`` flag. Data records have a 1-based ``record_no`` that runs across all files in
    path order.

    Raises:
        InputError: If a file ends inside a quoted cell.
    """
    lines = materialize(_scan_lines(spark, path, path_pattern))
    split_starts = _compute_split_starts(lines)
    headers = (
        _assemble_records(lines, split_starts)
        .filter("is_header")
        .select("file_path", F.col("text").alias("header"), *of_file)
    )
    return _assemble_records(
        lines,
        materialize_lookup(split_starts.join(headers, "file_path")),
        headers.drop("file_path").columns,
    )


def _assemble_records(
    lines: DataFrame, split_starts: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Combine lines into records, keeping ``passthrough_columns`` from ``split_starts``."""
    joined = attach(lines, split_starts, _SPLIT_KEYS, "inner")
    split_is_quoted = F.col("split_is_quoted")
    running_count = _running_record_count(split_is_quoted)
    is_multiline = _starts_quoted(split_is_quoted) | _ends_quoted(split_is_quoted)
    # True for every header. This predicate lets the header scan skip nearly all pages of the materialized lines.
    is_header_candidate = (F.col("records_if_outside") <= 1) | (
        F.col("records_if_inside") <= 1
    )
    record_columns = [
        "file_path",
        *passthrough_columns,
        (is_header_candidate & (F.col("records_before") + running_count == 1)).alias(
            "is_header"
        ),
        (F.col("shift") + running_count).alias("record_no"),
    ]
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block_start", "line_no", "line"))
    )["line"]
    multiline_records = (
        joined.filter(is_multiline)
        .groupBy(*record_columns)
        .agg(F.array_join(sorted_lines, ""))
    )
    records = (
        joined.filter(~is_multiline & ~_is_blank())
        .select(*record_columns, F.col("line").alias("text"))
        .union(multiline_records)
    )
    return records.withColumn("text", F.rtrim("text", F.lit("\r\n")))


def _scan_lines(spark: SparkSession, path: str, path_pattern: str) -> DataFrame:
    """Read all lines with their quote state. Only paths of large or compressed files are collected to the driver."""
    root = mounted_path(spark, path)
    file_path = F.col("file_path")
    if not root or not has_more_entries_than(root, _DISTRIBUTED_LISTING_THRESHOLD):
        return _read_lines_with_quote_state(spark, [path], path_pattern)
    files = list_files(spark, [root]).filter(
        file_path.rlike(path_pattern)
        & ~relativize_path(file_path, root).rlike(_HIDDEN_PATH_PATTERN)
    )
    can_read_whole = (F.col("size_bytes") <= _WHOLE_FILE_BYTES) & ~file_path.rlike(
        _COMPRESSED_PATH_PATTERN
    )
    lines = _split_files_into_records(read_payloads(files.filter(can_read_whole)))
    remaining_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.file_path)
        for row in files.filter(~can_read_whole).collect()
    ]
    if not remaining_paths:
        return lines
    normalized_path = F.url_decode(
        F.replace(
            F.regexp_replace(file_path, r"\Afile:/+", "/"), F.lit("+"), F.lit("%2B")
        )
    )
    return lines.unionByName(
        _read_lines_with_quote_state(spark, remaining_paths, "").withColumn(
            "file_path", normalized_path
        )
    )


def _split_files_into_records(files: DataFrame) -> DataFrame:
    """Like :func:`_read_lines_with_quote_state` for whole files: one split per file and one ``line`` per record."""
    text = F.regexp_replace(F.col("payload").cast("string"), r"\A﻿", "")
    matches = evaluate_once(
        F.regexp_extract_all(text, F.lit(_RECORD_OR_UNTERMINATED_TAIL), 0)
    ).alias("found")
    lines = files.select("file_path", matches).withColumn("lines", F.size("found"))
    line_no = (F.col("index") + 1).cast("bigint")
    is_unterminated = (line_no == F.col("lines")) & ~F.col("line").rlike(
        rf"\A{_RECORD}\z"
    )
    return lines.select(
        "file_path", "lines", F.posexplode("found").alias("index", "line")
    ).select(
        "file_path",
        F.lit(0).cast("bigint").alias("block_start"),
        "line",
        *(
            line_no.alias(name)
            for name in ("line_no", "records_if_outside", "records_if_inside")
        ),
        *(is_unterminated.alias(name) for name in ("from_outside", "from_inside")),
        *(F.lit(False).alias(name) for name in ("swapped", "settled")),
    )


def _read_lines_with_quote_state(
    spark: SparkSession, paths: list[str], path_pattern: str
) -> DataFrame:
    """Read each ``line`` with its terminator, and compute its quote state for both starting states of its split."""
    line = F.col("line")
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    terminated_line = F.concat("value", F.lit("\n"))
    has_embedded_cr = F.instr("value", "\r") < F.length("value")
    cr_split_lines = F.when(
        F.col("value").contains("\r") & has_embedded_cr,
        F.split(terminated_line, r"(?<=\r)(?!\n)"),
    )
    lines = (
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        .filter(F.col("_metadata.file_path").rlike(path_pattern))
        .select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
        )
        .select(
            *_SPLIT_KEYS,
            F.explode(cr_split_lines.otherwise(F.array(terminated_line))).alias("line"),
        )
        .withColumns(
            {
                "line_no": F.monotonically_increasing_id(),
                "from_outside": line.contains('"')
                & ~line.rlike(_ENDS_UNQUOTED_FROM_OUTSIDE),
                "from_inside": ~line.contains('"')
                | ~line.rlike(_ENDS_UNQUOTED_FROM_INSIDE),
            }
        )
    )

    def count_record_starts(split_is_quoted: bool) -> Column:
        return F.count_if(~_starts_quoted(F.lit(split_is_quoted)) & ~_is_blank()).over(
            split_window
        )

    counts = {
        "records_if_outside": count_record_starts(False),
        "records_if_inside": count_record_starts(True),
    }
    return _propagate_quote_state(lines, split_window).withColumns(counts)


def _compute_split_starts(lines: DataFrame) -> DataFrame:
    """Compute each split's starting quote state, count of preceding records in its file, and record number offset."""
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    unquoted = F.lit(False)
    summaries = lines.groupBy(*_SPLIT_KEYS).agg(
        F.max_by(_ends_quoted(unquoted), "line_no").alias("from_outside"),
        F.max_by(_ends_quoted(~unquoted), "line_no").alias("from_inside"),
        *(
            F.max(name).alias(name)
            for name in ("records_if_outside", "records_if_inside")
        ),
    )
    record_count = _running_record_count(_starts_quoted(unquoted))
    resolved = _propagate_quote_state(summaries, file_window).select(
        *_SPLIT_KEYS,
        _starts_quoted(unquoted).alias("split_is_quoted"),
        record_count.alias("records"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        (
            _ends_quoted(unquoted) & F.lead("block_start").over(file_window).isNull()
        ).alias("is_cut_off"),
    )
    splits, metrics = materialize_with_metrics(
        resolved, cut_off=F.min(F.when(F.col("is_cut_off"), F.col("file_path")))
    )
    if metrics["cut_off"]:
        raise InputError(f"{metrics['cut_off']} ends inside a quoted cell.")
    has_header = (F.col("records_before") == 0) & (F.col("records") > 0)
    cumulative_counts = running_total(
        splits,
        [],
        _SPLIT_KEYS,
        F.col("records") - has_header.cast("int"),
        "rows_so_far",
    )
    offset = F.col("rows_so_far") - F.col("records")
    return materialize_lookup(
        cumulative_counts.select(
            *_SPLIT_KEYS, "split_is_quoted", "records_before", offset.alias("shift")
        )
    )


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate the quote state transitions, ``from_outside`` and ``from_inside``, that precede each segment.

    A segment (a line or a split) preserves the state, toggles it, or resets it to a fixed value. The result
    therefore depends only on the last reset and the parity of the toggles.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_toggled = F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1
    last_reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("swapped")),
        ignorenulls=True,
    )
    return segments.withColumn("swapped", is_toggled).withColumn(
        "settled", last_reset_state.over(preceding_window)
    )


def _is_blank() -> Column:
    return F.col("line").isin("\n", "\r\n", "\r")


def _starts_quoted(initially_quoted: Column) -> Column:
    return F.coalesce("settled", initially_quoted) != F.col("swapped")


def _ends_quoted(initially_quoted: Column) -> Column:
    return F.when(_starts_quoted(initially_quoted), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )


def _running_record_count(split_is_quoted: Column) -> Column:
    return F.when(split_is_quoted, F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )
