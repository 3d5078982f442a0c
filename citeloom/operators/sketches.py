"""Approximate aggregations using mergeable sketches, which need a single scan and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.citations import cited_ids
from citeloom.operators.hits import filter_hits_with_id, mode_label
from citeloom.operators.skew import number_rows
from citeloom.workspace import materialize_lookup

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Distinct-count sketches have 2^14 slots, for a standard error of 0.8%.
SKETCH_BITS = 14

# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def estimate_bounds(
    metrics: DataFrame, metric_names: Sequence[str], low: float, high: float
) -> DataFrame:
    """Return each metric's non-null count and approximate ``low`` and ``high`` quantiles as ``q05`` and ``q95``."""

    def summarize_metric(name: str) -> Column:
        bounds = F.percentile_approx(
            F.col(name).cast("double"), [low, high], QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("value_count"),
            bounds[0].alias("q05"),
            bounds[1].alias("q95"),
        )

    return metrics.agg(
        F.array(*map(summarize_metric, metric_names)).alias("summaries")
    ).select(F.inline("summaries"))


def estimate_distinct_papers(hits: DataFrame) -> DataFrame:
    """Count hits and estimate distinct papers by mode and year, with totals labelled ``ALL``."""
    labels = {
        "mode_label": mode_label(),
        "year_label": F.coalesce(F.col("year").cast("string"), F.lit("UNKNOWN")),
    }
    return (
        filter_hits_with_id(hits)
        .withColumns(labels)
        .groupBy(*labels)
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("paper_id", SKETCH_BITS).alias("sketch"),
        )
        .cube(*labels)
        .agg(
            F.sum("hits").alias("hits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("papers"),
        )
        .fillna("ALL", list(labels))
    )


def estimate_overlaps(hits: DataFrame) -> DataFrame:
    """Estimate the number of papers in the union and intersection of each pair of searches.

    Hits are aggregated into one theta sketch per search. Search IDs are paired first, then joined to their sketches.
    """
    sketches = materialize_lookup(
        hits.filter(F.col("paperId") != "")
        .groupBy("search_id")
        .agg(F.theta_sketch_agg("paperId", SKETCH_BITS).alias("sketch"))
    )
    num_searches = sketches.count()
    numbered = number_rows(sketches.select("search_id"), [], ["search_id"], "place")
    later_positions = F.when(
        F.col("place") < num_searches,
        F.sequence(F.col("place") + 1, F.lit(num_searches)),
    )
    pairs = numbered.withColumn("place", F.explode(later_positions)).toDF(
        "search_a", "place"
    )
    pairs = pairs.join(numbered.toDF("search_b", "place"), "place")
    with_sketch_a = pairs.join(sketches.toDF("search_a", "sketch_a"), "search_a")
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return with_sketch_a.join(sketches.toDF("search_b", "sketch_b"), "search_b").select(
        "search_a",
        "search_b",
        union_size.alias("union_papers"),
        F.least(overlap, union_size).alias("shared_papers"),
    )


def estimate_most_cited(
    reference_lists: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find papers that receive at least ``1 / share_denominator`` of all citations, with estimated counts.

    The sketch is sized to keep the error below a quarter of that share, and the threshold is three quarters
    of it. Every paper with the full share is therefore reported, and none with less than half of it.
    """
    max_tracked = 16 * share_denominator
    counts = F.expr(f"approx_top_k_estimate(sketch, {2 * share_denominator:d})")
    return (
        reference_lists.select(F.explode(cited_ids()).alias("cited"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(cited, {max_tracked:d})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant: with no grouping key, empty partitions emit sketches that Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked:d})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            F.inline(counts).alias("cited_paper_id", "citations"),
            F.col("total").alias("total_references"),
        )
        .filter(
            4 * share_denominator * F.col("citations") >= 3 * F.col("total_references")
        )
    )
