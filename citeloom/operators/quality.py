"""Data quality checks on enriched data: provenance counts, column coverage and conflicts with fetched records."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import empty_to_null, normalize_whitespace
from citeloom.operators.hits import mode_label
from citeloom.operators.skew import attach

COVERAGE_COLUMNS = (
    "abstract",
    "doi",
    "open_access_pdf_url",
    "pages_total",
    "references_count",
    "citation_count",
    "_max_cited_year",
    "mean_author_hindex",
)

# Fields common to hits and paper records, mapped from hit column name to record column name.
_SHARED_FIELDS = {
    "title": "title",
    "publication_date": "publication_date",
    "year": "pub_year",
}


def run_stats(
    hits: DataFrame, dataset: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Build each run's provenance record: input and output row counts, requested and unique ID counts, and weights."""
    input_counts = hits.groupBy("run_id").agg(
        F.count("*").alias("records_in"),
        F.count("paper_id").alias("paper_ids_requested"),
        F.count_distinct("paper_id").alias("paper_ids_unique"),
    )
    return input_counts.join(
        dataset.groupBy("run_id").count(), "run_id", "left"
    ).select(
        "run_id",
        "records_in",
        F.coalesce("count", F.lit(0)).alias("records_out"),
        "paper_ids_requested",
        "paper_ids_unique",
        F.lit(json.dumps(dict(weights))).alias("weights"),
    )


def compute_column_coverage(enriched: DataFrame) -> DataFrame:
    """Compute the non-null rate of each enriched column, per run and mode and for the whole run."""
    by_mode = enriched.groupBy("run_id", mode_label().alias("scope")).agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in COVERAGE_COLUMNS)
    )
    by_scope = (
        by_mode.withColumn("scope", F.explode(F.array("scope", F.lit("ALL"))))
        .groupBy("run_id", "scope")
        .agg(*(F.sum(name).alias(name) for name in ("total_rows", *COVERAGE_COLUMNS)))
    )
    by_column = by_scope.unpivot(
        ["run_id", "scope", "total_rows"],
        COVERAGE_COLUMNS,
        "column_name",
        "filled_rows",
    )
    fill_rate = (F.col("filled_rows") / F.col("total_rows")).alias("filled_share")
    return by_column.select(
        "run_id", "scope", "column_name", "total_rows", "filled_rows", fill_rate
    )


def find_conflicts(hits: DataFrame, papers: DataFrame) -> DataFrame:
    """Return one row per cleaned hit and field whose value is missing or differs from the paper record's.

    Values are compared case-insensitively after normalizing whitespace.
    """

    def normalize_value(name: str) -> Column:
        return empty_to_null(normalize_whitespace(F.col(name)))

    def build_field_pair(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).cast("string").alias("hit_value"),
            F.col("record")[_SHARED_FIELDS[name]].cast("string").alias("record_value"),
        )

    records = papers.select(
        "paper_id", F.struct(*_SHARED_FIELDS.values()).alias("record")
    )
    hit_value = F.col("hit_value")
    record_value = F.col("record_value")
    conflict = F.when(hit_value.isNull(), "missing").when(
        F.lower(hit_value) != F.lower(record_value), "differs"
    )
    return (
        attach(hits, records, ["paper_id"], "inner")
        .select(
            "hit_id",
            "run_id",
            "paper_id",
            F.inline(F.array(*map(build_field_pair, _SHARED_FIELDS))),
        )
        .filter(~hit_value.eqNullSafe(record_value))
        .withColumns(
            {
                "hit_value": normalize_value("hit_value"),
                "record_value": normalize_value("record_value"),
            }
        )
        .select(
            "hit_id",
            "field_name",
            "run_id",
            "paper_id",
            conflict.alias("conflict"),
            hit_value,
            record_value,
        )
        .filter(record_value.isNotNull() & F.col("conflict").isNotNull())
    )
