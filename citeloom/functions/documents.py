"""Column expressions for the file names, paths, URLs and payloads of downloaded documents."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import regexp_extract_or_null

PDF_SIGNATURE = b"%PDF-"
SMALL_BODY_BYTES = 1024

# File suffixes of converted documents, longest first.
TEI_SUFFIXES = (".grobid.tei.xml", ".tei.xml", ".xml")
XML_NAME_PATTERN = r"(?i)\.xml\z"

_TEI_SUFFIX_PATTERN = rf"(?i:{'|'.join(map(re.escape, TEI_SUFFIXES))})\z"
_ORIGIN_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]+)"
_GLOB_TOKEN_PATTERN = re.compile(r"\*\*/|\[!?\]?[^\]/]*\]|.", re.DOTALL)
_WILDCARD_TO_REGEX = {"**/": "(?:[^/]+/)*", "*": "[^/]*", "?": "[^/]"}


def size_bytes(payload: Column) -> Column:
    """Return the payload size in bytes, or null for a null payload."""
    return F.octet_length(payload).cast("bigint")


def is_pdf(payload: Column) -> Column:
    """Check whether a payload starts with the PDF signature. Never returns null."""
    return F.substring(payload, 1, len(PDF_SIGNATURE)).eqNullSafe(F.lit(PDF_SIGNATURE))


def content_digest(payload: Column) -> Column:
    """Return the payload's SHA-256 digest as lowercase hex."""
    return F.sha2(payload, 256)


def pdf_file_name(title: Column, paper_id: Column) -> Column:
    """Build a PDF file name from the title, replacing non-alphanumerics with ``_``, or fall back to the paper id."""
    stem = F.when(
        title != "", F.regexp_replace(title, r"[^\p{L}\p{N}]", "_")
    ).otherwise(paper_id)
    return F.concat(stem, F.lit(".pdf"))


def url_origin(url: Column) -> Column:
    """Return a URL's lowercased scheme and unchanged authority, or null if either is missing."""
    return F.concat(
        F.lower(regexp_extract_or_null(url, _ORIGIN_PATTERN, 1)),
        F.regexp_extract(url, _ORIGIN_PATTERN, 2),
    )


def url_host(url: Column) -> Column:
    """Return a URL's lowercased host without scheme, user info or port, or an empty string if it has none."""
    return F.lower(
        F.regexp_replace(
            F.regexp_extract(url, _ORIGIN_PATTERN, 2), r"\A.*@|:[0-9]*\z", ""
        )
    )


def origin_label(url: Column) -> Column:
    """Return the URL origin used to group reports, or ``(none)`` if it is missing."""
    return F.coalesce(url_origin(url), F.lit("(none)"))


def base_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def relativize_path(path: Column, base_dir: str) -> Column:
    """Return ``path`` relative to ``base_dir``, which must contain it."""
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))


def is_xml_path(path: Column) -> Column:
    """Check whether a path ends in ``.xml``, ignoring case."""
    return path.rlike(XML_NAME_PATTERN)


def replace_suffix(path: Column, suffix: str) -> Column:
    """Replace a path's TEI suffix with ``suffix``, falling back to replacing its last extension."""
    return F.concat(
        F.regexp_replace(path, rf"{_TEI_SUFFIX_PATTERN}|\.[^./]*\z", ""), F.lit(suffix)
    )


def text_file_name(path: Column) -> Column:
    """Return the file name for the text extracted from the TEI file at ``path``."""
    return replace_suffix(base_name(path), ".txt")


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether the full path matches a case-sensitive glob. Only ``**/`` matches across directories."""
    return path.rlike(
        rf"\A{''.join(map(_glob_token_to_regex, _GLOB_TOKEN_PATTERN.findall(pattern)))}\z"
    )


def _glob_token_to_regex(part: str) -> str:
    class_chars = part[1:-1].removeprefix("!")
    if part.startswith("[") and class_chars:
        negation = "^/" if part.startswith("[!") else ""
        return f"[{negation}{'-'.join(map(re.escape, class_chars.split('-')))}]"
    return _WILDCARD_TO_REGEX.get(part) or re.escape(part)
