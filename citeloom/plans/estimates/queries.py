"""Approximate aggregates across all runs, for cases that do not need exact values."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs.selection import compute_paper_metrics, read_hits
from citeloom.operators import sketches
from citeloom.operators.pages import flatten_hits, parse_pages
from citeloom.params import DEFAULT_PARAMS, METRICS, SelectionParams
from citeloom.sources.tables import load_table


def approx_metric_bounds(
    spark: SparkSession, data_dir: str, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate the clipping bounds of the five selection metrics across all runs."""
    metrics = compute_paper_metrics(spark, data_dir, params)
    return sketches.estimate_bounds(
        metrics, METRICS, params.low_quantile, params.high_quantile
    )


def approx_distinct_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paper counts across all runs, by mode and year and in total."""
    return sketches.estimate_distinct_papers(read_hits(spark, data_dir))


def approx_search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of papers shared by each pair of saved searches across all their harvests."""
    return sketches.estimate_overlaps(
        flatten_hits(parse_pages(load_table(spark, data_dir, "search_pages")))
    )


def approx_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers that account for at least 0.1% of all citations, with estimated counts."""
    return sketches.estimate_most_cited(load_table(spark, data_dir, "reference_lists"))
