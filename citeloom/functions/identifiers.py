"""Extraction and normalization of paper ids, author ids and DOIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.arrays import let
from citeloom.functions.json_values import json_string
from citeloom.functions.text import (
    NOT_SPACE,
    empty_to_null,
    regexp_extract_or_null,
    trim_short,
)

# URL prefix of the DOI resolver, or of its placeholder under the reserved example domain.
DOI_RESOLVER_PATTERN = r"(?i:https?://(?:dx\.)?doi\.(?:org|example)/)"


def resolve_paper_id(top_level_id: Column, nested_id: Column) -> Column:
    """Return the top-level id, falling back to the nested id if null or empty. Paper ids are never trimmed."""
    return F.coalesce(empty_to_null(top_level_id), empty_to_null(nested_id))


def resolve_author_id(top_level_id: Column, nested_id: Column) -> Column:
    """Return the top-level id, or the nested id if it is null or empty. The result is trimmed, and null if blank."""
    return empty_to_null(trim_short(F.coalesce(empty_to_null(top_level_id), nested_id)))


def normalize_doi(candidate: Column) -> Column:
    """Lowercase a DOI and strip the resolver prefix and surrounding slashes.

    Returns null if the result contains a space or has no slash.
    """
    bare_doi = trim_short(
        F.regexp_replace(trim_short(candidate), rf"\A{DOI_RESOLVER_PATTERN}", "")
    )
    return let(
        F.lower(F.btrim(bare_doi, F.lit("/"))),
        lambda doi: F.when(doi.contains("/") & ~doi.contains(" "), doi),
    )


def doi_from_external_ids(external_ids: Column) -> Column:
    """Extract the DOI from a ``VARIANT`` of external ids, using key ``DOI`` and falling back to ``doi``."""
    has_upper_key = F.try_variant_get(external_ids, "$.DOI", "string") != ""
    upper_value, lower_value = (
        F.try_variant_get(external_ids, path, "variant") for path in ("$.DOI", "$.doi")
    )
    return normalize_doi(
        let(F.when(has_upper_key, upper_value).otherwise(lower_value), json_string)
    )


def doi_from_url(url: Column) -> Column:
    """Extract the DOI that follows the first resolver prefix anywhere in a URL."""
    return normalize_doi(
        regexp_extract_or_null(url, f"{DOI_RESOLVER_PATTERN}({NOT_SPACE}*)")
    )
