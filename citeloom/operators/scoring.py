"""Score and shortlist the papers in each run."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.dates import full_date
from citeloom.operators.hits import RUN_PAPER_KEYS
from citeloom.operators.skew import attach, exact_quantiles, number_rows, top_per_group
from citeloom.operators.skew.blocks import GroupSizes
from citeloom.params import DEFAULT_PARAMS, METRICS, SelectionParams
from citeloom.workspace import materialize

SCORE_DECIMALS = 9

# A shorter delay between a paper's newest cited work and its own publication scores higher.
_LOWER_IS_BETTER = {"recency_delay_years"}


def compute_metrics(
    papers: DataFrame, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the five selection metrics from enriched papers, one row per run and paper."""
    age_days = F.datediff(
        F.lit(params.as_of.isoformat()).cast("date"),
        full_date(F.col("publication_date")),
    )
    return papers.select(
        *RUN_PAPER_KEYS,
        F.try_subtract("pages_total", F.coalesce("references_pages", F.lit(0))).alias(
            "pages_minus_refs"
        ),
        "references_count",
        (F.col("year").cast("bigint") - F.col("_max_cited_year")).alias(
            "recency_delay_years"
        ),
        (F.col("citation_count") / F.when(age_days < 1, 1).otherwise(age_days)).alias(
            "cites_per_day"
        ),
        "mean_author_hindex",
    )


def quantile_scale(
    metrics: DataFrame, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Clip each metric to its run's exact low and high quantiles, then scale it to [0, 1].

    The result is null if the input value is null or the two quantiles are equal. ``metrics`` is read more
    than once.
    """

    def scale_metric(name: str) -> Column:
        value = F.col(name)
        low = F.col("bounds")[name][0]
        high = F.col("bounds")[name][1]
        clipped = F.when(value < low, low).when(value > high, high).otherwise(value)
        return F.when(high > low, (clipped - low) / (high - low)).alias(name)

    quantiles = exact_quantiles(
        metrics, ["run_id"], METRICS, [params.low_quantile, params.high_quantile]
    )
    bounds = quantiles.select("run_id", F.struct(*METRICS).alias("bounds"))
    return attach(metrics, bounds, ["run_id"]).select(
        *RUN_PAPER_KEYS, *map(scale_metric, METRICS)
    )


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the scaled metrics. Null metrics contribute zero."""

    def weight_metric(name: str) -> Column:
        value = 1 - F.col(name) if name in _LOWER_IS_BETTER else F.col(name)
        return F.coalesce(value * float(weights[name]), F.lit(0.0))

    return F.round(reduce(add, map(weight_metric, METRICS)), SCORE_DECIMALS)


def build_shortlist(
    scaled: DataFrame,
    params: SelectionParams = DEFAULT_PARAMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each run's top papers by score, plus the extra columns in ``keep``. Break ties by lowest paper ID."""
    metrics_used = reduce(
        add, (F.col(name).isNotNull().cast("int") for name in METRICS)
    )
    scored = scaled.withColumns(
        {"score": weighted_score(params.weights), "metrics_used": metrics_used}
    )
    top_papers = top_per_group(
        scored,
        ["run_id"],
        [F.desc("score"), "paper_id"],
        params.shortlist_size,
        "paper_rank",
    )
    return top_papers.select(
        *RUN_PAPER_KEYS, "paper_rank", "score", "metrics_used", *keep
    )


def compute_weight_sensitivity(
    scaled: DataFrame, params: SelectionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Measure how each run's shortlist changes when one weight at a time is set to zero.

    To avoid re-sorting each run, papers are bucketed using the run's few shortlisted papers as boundaries.
    Cumulative bucket counts then give the new ranks. Each paper is shuffled as a single row and exploded to
    one row per weight only after the join to the sorted shortlists. ``scaled`` is read several times.
    """
    variant_keys = ["run_id", "left_out"]
    sort_keys = {
        name: _sort_key_without_metric(name, params.weights) for name in METRICS
    }
    sorted_shortlists = (
        _shortlisted_rows(scaled, params)
        .groupBy("run_id")
        .agg(
            *(
                _collect_sorted_shortlist(sort_keys[name]).alias(f"ladder_{name}")
                for name in METRICS
            )
        )
    )
    variants = (
        F.struct(
            F.lit(name).alias("left_out"),
            sort_key.alias("standing"),
            F.col(f"ladder_{name}").alias("ladder"),
        )
        for name, sort_key in sort_keys.items()
    )
    bucket_index = F.size(
        F.filter("ladder", lambda entry: entry["standing"] < F.col("standing"))
    )
    # The top paper is always in the first bucket, so the other buckets do not need to track an ID.
    best_sort_key = F.min(F.when(F.col("gap_no") == 0, F.col("standing")))
    buckets = (
        attach(scaled, sorted_shortlists, ["run_id"], "inner")
        .select("run_id", F.inline(F.array(*variants)))
        .filter(F.col("standing") <= F.element_at("ladder", -1)["standing"])
        .withColumn("gap_no", bucket_index)
        .groupBy(
            *variant_keys,
            "gap_no",
            F.get("ladder.paper_rank", "gap_no").alias("old_rank"),
        )
        .agg(F.count("*").alias("papers"), best_sort_key["paper_id"].alias("best"))
    )
    # Each bucket ends at the shortlisted paper identified by old_rank, so the running count is its new rank.
    new_rank = F.sum("papers").over(Window.partitionBy(*variant_keys).orderBy("gap_no"))
    return (
        buckets.withColumn("new_rank", new_rank)
        .groupBy(*variant_keys)
        .agg(
            F.count("*").cast("int").alias("shortlisted"),
            F.count_if(F.col("new_rank") <= params.shortlist_size)
            .cast("int")
            .alias("still_shortlisted"),
            F.max(F.abs(F.col("new_rank") - F.col("old_rank"))).alias("largest_shift"),
            F.min("best").alias("new_best"),
        )
    )


def _shortlisted_rows(scaled: DataFrame, params: SelectionParams) -> DataFrame:
    """Return the shortlisted papers' rows with ``paper_rank``. A join is needed only if there are duplicate keys."""
    key_hashes = scaled.select(F.xxhash64(*RUN_PAPER_KEYS).alias("key"))
    if GroupSizes.measure(key_hashes, ["key"]).largest > 1:
        return build_shortlist(scaled, params).join(scaled, RUN_PAPER_KEYS)
    return build_shortlist(scaled, params, keep=METRICS).dropna(subset=RUN_PAPER_KEYS)


def _sort_key_without_metric(metric: str, weights: Mapping[str, float]) -> Column:
    """Return a paper's sort key with the weight of ``metric`` set to zero. Lower is better."""
    return F.struct(
        (-weighted_score({**weights, metric: 0})).alias("deficit"), "paper_id"
    )


def _collect_sorted_shortlist(sort_key: Column) -> Column:
    """Aggregate shortlisted papers into an array of (``standing``, ``paper_rank``) structs, sorted best first."""
    return F.sort_array(
        F.collect_list(F.struct(sort_key.alias("standing"), "paper_rank"))
    )


def build_download_manifest(
    shortlist: DataFrame, first_hits: DataFrame, papers: DataFrame
) -> DataFrame:
    """Return shortlisted papers with a PDF URL, deduplicated across runs and indexed by best rank, then most runs."""
    urls = papers.select(
        "paper_id", F.col("open_access_pdf.url").alias("open_access_pdf_url")
    )
    downloads = materialize(
        shortlist.join(first_hits.select(*RUN_PAPER_KEYS, "title"), RUN_PAPER_KEYS)
        .groupBy("paper_id")
        .agg(
            F.min_by("title", "run_id").alias("title"),
            F.count("*").alias("runs"),
            F.min("paper_rank").alias("best_rank"),
        )
        .join(urls.filter(F.col("open_access_pdf_url") != ""), "paper_id")
    )
    return number_rows(
        downloads, [], ["best_rank", -F.col("runs"), "paper_id"], "place"
    ).select(
        (F.col("place") - 1).alias("row_idx"),
        F.col("paper_id").alias("paperId"),
        "open_access_pdf_url",
        "title",
        "runs",
        "best_rank",
    )
