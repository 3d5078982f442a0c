"""Clean, number, deduplicate and batch the search hits of selection runs.

Within a run, precise hits sort before all others, then by ``hit_id``. This order determines
the provenance row number and which hit counts as a paper's first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.lists import normalize_list
from citeloom.functions.numbers import coerce_integer, sum_or_zero
from citeloom.functions.reuse import built_once
from citeloom.functions.text import blank_to_null, empty_to_null
from citeloom.operators.skew import attach, first_per_group, number_rows
from citeloom.workspace import materialize_with_broadcast_flag

RUN_PAPER_KEYS = ["run_id", "paper_id"]
ROW_NUMBER_COLUMN = "_prov_csv_row"

# Optional column naming the list cells that were already in canonical form in the source file.
CANONICAL_CELLS = "canonical_cells"

# Dataset columns that are usually fetched but may already be present in a hit file, such as a manually entered URL.
ENTERED_COLUMN_TYPES = {
    "citation_count": "bigint",
    "external_ids": "string",
    "is_open_access": "boolean",
    "open_access_pdf_url": "string",
    "journal_pages_range": "string",
    "pages_total": "bigint",
    "references_count": "bigint",
    "_max_cited_year": "int",
    "authors_hindex_list": "string",
    "mean_author_hindex": "double",
}


def is_precise() -> Column:
    """Return whether a hit comes from the precise search. All other hits count as broad."""
    return F.col("search_mode").eqNullSafe("PRECISE")


def mode_label() -> Column:
    """Return the search mode label, ``PRECISE`` or ``BROAD``."""
    return F.when(is_precise(), "PRECISE").otherwise("BROAD")


def hit_order() -> list[Column]:
    """Return the sort keys for hits within a run."""
    return [~is_precise(), F.col("hit_id")]


def clean_hits(raw_hits: DataFrame) -> DataFrame:
    """Cast raw string columns to their types, convert empty strings to null and normalize lists."""
    entered_columns = (
        _cast_entered_column(name).alias(name)
        for name in ENTERED_COLUMN_TYPES
        if name in raw_hits.columns
    )
    return raw_hits.select(
        "hit_id",
        "run_id",
        *_clean_columns(CANONICAL_CELLS in raw_hits.columns),
        *entered_columns,
    )


def _cast_entered_column(name: str) -> Column:
    data_type = ENTERED_COLUMN_TYPES[name]
    return (
        coerce_integer(F.col(name), data_type)
        if data_type.endswith("int")
        else empty_to_null(F.col(name)).try_cast(data_type)
    )


@built_once
def _clean_columns(has_canonical_cells: bool) -> list[Column]:
    def clean_list_column(name: str) -> Column:
        is_canonical = (
            F.array_contains(CANONICAL_CELLS, name)
            if has_canonical_cells
            else F.lit(False)
        )
        return F.when(is_canonical, empty_to_null(F.col(name))).otherwise(
            normalize_list(F.col(name))
        )

    text_columns = ("search_mode", "paper_id", "title", "publication_date", "abstract")
    count_columns = ("influential_citation_count", "references_pages")
    return [
        *(empty_to_null(F.col(name)).alias(name) for name in text_columns),
        *(coerce_integer(F.col(name)).alias(name) for name in count_columns),
        *(
            clean_list_column(name).alias(name)
            for name in ("publication_types", "fields_of_study")
        ),
        coerce_integer(F.col("pub_year"), "int").alias("year"),
        blank_to_null(F.col("doi")).alias("doi"),
    ]


def number_hits(hits: DataFrame) -> DataFrame:
    """Add the 1-based provenance row number within each run."""
    return number_rows(hits, ["run_id"], hit_order(), ROW_NUMBER_COLUMN)


def with_export_columns(hits: DataFrame) -> DataFrame:
    """Add the ``mode``, ``_mode_display`` and ``paperId`` aliases used in exported tables."""
    mode = F.col("search_mode")
    return hits.withColumns(
        {"mode": mode, "_mode_display": mode, "paperId": F.col("paper_id")}
    )


def filter_hits_with_id(hits: DataFrame) -> DataFrame:
    """Return the hits with a non-empty paper id."""
    return hits.filter(F.col("paper_id") != "")


def get_first_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate to the first hit per run and paper, without filling missing values from later hits."""
    return first_per_group(filter_hits_with_id(hits), RUN_PAPER_KEYS, hit_order())


def with_row_number_and_citing_year(hits: DataFrame) -> DataFrame:
    """Add the provenance row number and ``citing_year``, the year of the paper's first hit in the run.

    Only papers with conflicting years need a lookup; other hits use their own year. If the lookup is too
    large to broadcast, the join runs on a narrow projection. Either way, full rows are shuffled only once.
    """
    resolved_years, is_broadcast = materialize_with_broadcast_flag(
        _resolve_conflicting_years(hits)
    )
    projected = (
        hits
        if is_broadcast
        else hits.select("hit_id", *RUN_PAPER_KEYS, "search_mode", "year")
    )
    citing_year = F.when(F.col("is_disputed"), F.col("citing_year")).otherwise(
        F.col("year")
    )
    numbered_hits = attach(
        number_hits(projected), resolved_years, RUN_PAPER_KEYS
    ).withColumn("citing_year", citing_year)
    if not is_broadcast:
        numbered_hits = hits.join(
            numbered_hits.select("hit_id", ROW_NUMBER_COLUMN, "citing_year"), "hit_id"
        )
    return numbered_hits.select(*hits.columns, ROW_NUMBER_COLUMN, "citing_year")


def _resolve_conflicting_years(hits: DataFrame) -> DataFrame:
    """Return the first hit's year for each run and paper whose years differ or are only partly null."""
    year = F.col("year")
    first_precise_year, first_year = (
        F.min_by(year, sort_key)
        for sort_key in (F.when(is_precise(), F.col("hit_id")), "hit_id")
    )
    return (
        hits.filter(F.col("paper_id").isNotNull())
        .groupBy(*RUN_PAPER_KEYS)
        .agg(
            F.when(F.bool_or(is_precise()), first_precise_year)
            .otherwise(first_year)
            .alias("citing_year"),
            (
                (F.min(year) < F.max(year)) | F.count(year).between(1, F.count("*") - 1)
            ).alias("is_disputed"),
        )
        .filter("is_disputed")
    )


def summarize_papers(numbered_hits: DataFrame) -> DataFrame:
    """Return one row per run and paper with its hit count and its first hit's row number, mode, title and year."""
    first_hit_columns = (
        F.min_by(name, ROW_NUMBER_COLUMN).alias(name)
        for name in ("search_mode", "title", "year")
    )
    return (
        filter_hits_with_id(numbered_hits)
        .groupBy(*RUN_PAPER_KEYS)
        .agg(
            F.min(ROW_NUMBER_COLUMN).alias("first_row"),
            *first_hit_columns,
            F.count("*").alias("hits"),
        )
    )


def compare_modes(hits: DataFrame) -> DataFrame:
    """Compute each run's overlap between precise and broad results, and count its duplicate hits."""
    papers = hits.groupBy(*RUN_PAPER_KEYS).agg(
        F.count("*").alias("hits"),
        F.bool_or(is_precise()).alias("precise"),
        F.bool_or(~is_precise()).alias("broad"),
    )
    has_id = F.col("paper_id").isNotNull()
    in_precise = F.col("precise")
    in_broad = F.col("broad")
    overlap_count = F.count_if(has_id & in_precise & in_broad)
    return papers.groupBy("run_id").agg(
        F.sum("hits").alias("hits"),
        sum_or_zero(F.when(~has_id, F.col("hits"))).alias("hits_without_id"),
        F.count("paper_id").alias("papers"),
        F.count_if(has_id & ~in_broad).alias("precise_only"),
        F.count_if(has_id & ~in_precise).alias("broad_only"),
        overlap_count.alias("in_both"),
        sum_or_zero(F.when(has_id, F.col("hits") - 1)).alias("duplicate_hits"),
        F.try_divide(overlap_count, F.count("paper_id")).alias("jaccard"),
    )


def batch_ids(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    batch_size: int,
) -> DataFrame:
    """Split each group's ordered ids into ``ids`` arrays of up to ``batch_size``, with a 0-based ``batch_no``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", id_column)))[id_column]
    return (
        number_rows(df, keys, order_by, "place")
        .groupBy(*keys, F.expr(f"(place - 1) div {batch_size:d}").alias("batch_no"))
        .agg(ordered_ids.alias("ids"))
    )


def paper_id_batches(hits: DataFrame, batch_size: int) -> DataFrame:
    """Split each run's paper ids into lookup batches, preserving row order and duplicates."""
    return batch_ids(
        filter_hits_with_id(hits), "paper_id", ["run_id"], hit_order(), batch_size
    )
