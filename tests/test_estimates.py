"""Tests that sketches stay within their error bounds, including on inputs large enough to force approximation."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql import functions as F

from citeloom.operators import sketches
from citeloom.params import METRICS
from citeloom.plans.estimates import queries
from tests.support import run_statement, to_sorted_tuples


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def check_overlaps(result, papers: dict[int, set]) -> None:
    estimates = {
        (left, right): counts for left, right, *counts in to_sorted_tuples(result)
    }
    assert sorted(estimates) == list(combinations(sorted(papers), 2))
    for (left, right), (approx_union, approx_intersection) in estimates.items():
        union = len(papers[left] | papers[right])
        assert is_close(approx_union, union, union) and is_close(
            approx_intersection, len(papers[left] & papers[right]), union
        )
        assert 0 <= approx_intersection <= approx_union


def check_most_cited(result, counts: Counter) -> None:
    total = counts.total()
    actual = to_sorted_tuples(result)
    assert {
        paper_id for paper_id, count in counts.items() if count >= total / 1000
    } <= {paper_id for paper_id, *_ in actual}
    for paper_id, estimate, reported_total in actual:
        assert counts[paper_id] >= total / 2000 >= abs(estimate - counts[paper_id])
        assert reported_total == total


def test_approx_metric_bounds(spark, data_dir):
    metrics = run_statement(data_dir, "selection_metrics")
    actual = to_sorted_tuples(queries.approx_metric_bounds(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(METRICS)
    for name, count, *estimates in actual:
        values = sorted(metrics[name].drop_null().to_pylist())
        assert count == len(values)
        for quantile, estimate in zip((0.05, 0.95), estimates):
            ranks = math.floor((quantile - 0.002) * count), math.ceil(
                (quantile + 0.002) * count + 1
            )
            low, high = (values[min(max(rank, 1), count) - 1] for rank in ranks)
            assert low <= estimate <= high


def test_approx_distinct_papers(spark, data_dir):
    groups = defaultdict(list)
    for hit in run_statement(data_dir, "load_hit_tables").to_pylist():
        mode = "PRECISE" if hit["mode"] == "PRECISE" else "BROAD"
        year = "UNKNOWN" if hit["year"] is None else str(hit["year"])
        for group_key in (
            product((mode, "ALL"), (year, "ALL")) if hit["paperId"] else []
        ):
            groups[group_key].append(hit["paperId"])
    actual = to_sorted_tuples(queries.approx_distinct_papers(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group_key, len(ids)) for group_key, ids in groups.items()
    )
    for mode, year, _, estimate in actual:
        assert is_close(
            estimate, len(set(groups[mode, year])), len(set(groups[mode, year]))
        )


def test_approx_search_overlap(spark, data_dir):
    papers_by_search = defaultdict(set)
    for hit in run_statement(data_dir, "landed_hits").to_pylist():
        if hit["paperId"]:
            papers_by_search[hit["search_id"]].add(hit["paperId"])
    check_overlaps(queries.approx_search_overlap(spark, data_dir), papers_by_search)


def test_approx_overlap_of_large_searches(spark):
    id_ranges = {1: (0, 300_000), 5: (200_000, 400_000), 9: (0, 40)}
    papers_df = spark.range(400_000).withColumn("paperId", F.col("id").cast("string"))
    match_exprs = (
        F.when(F.col("id").between(low, high - 1), key)
        for key, (low, high) in id_ranges.items()
    )
    search_ids = F.array_compact(F.array(*match_exprs))
    hits_df = papers_df.withColumn("search_id", F.explode(search_ids))
    check_overlaps(
        sketches.estimate_overlaps(hits_df),
        {key: set(range(*bounds)) for key, bounds in id_ranges.items()},
    )


def test_approx_most_cited(spark, data_dir):
    cited_ids = run_statement(data_dir, "scan_reference_edges")[
        "cited_paper_id"
    ].drop_null()
    check_most_cited(
        queries.approx_most_cited(spark, data_dir), Counter(cited_ids.to_pylist())
    )


def test_approx_most_cited_with_long_tail(spark):
    cited_df = spark.range(400_000).selectExpr(
        "cast(floor(pow(1e9, rand(7))) AS STRING) AS paper_id"
    )
    references_df = cited_df.selectExpr(
        "array(struct(struct(paper_id) AS cited_paper)) AS data_items",
        "NULL AS reference_items",
    )
    counts = Counter(cited_df.toArrow()["paper_id"].to_pylist())
    assert len(counts) > 100_000
    check_most_cited(sketches.estimate_most_cited(references_df), counts)
