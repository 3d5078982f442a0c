"""Compare graph queries with pure-Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from citeloom.operators.cocitation import closest_partners
from citeloom.operators.graph import connected_components, snowball_search
from citeloom.plans.graph import queries
from citeloom.sources.schemas import REFERENCE_LISTS
from tests.odd_rows import cites
from tests.support import (
    assert_rows,
    make_df,
    read_rows,
    run_statement,
    to_sorted_tuples,
    write_tables,
)


def citation_links(data_dir: str) -> set[tuple[str, str]]:
    edges = to_sorted_tuples(run_statement(data_dir, "scan_reference_edges"))
    return {
        (paper, cited) for paper, _, cited, _ in edges if cited not in (None, paper)
    }


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_snowball_search_matches_breadth_first_search(spark, data_dir):
    hits = run_statement(data_dir, "harvest_corpus").to_pylist()
    seeds = [hit["paperId"] for hit in hits if hit["mode"] == "PRECISE"]
    edges, expected = citation_links(data_dir), []
    for direction, directed_edges in (
        ("backward", sorted(edges)),
        ("forward", sorted(edge[::-1] for edge in edges)),
    ):
        visited, depth = dict.fromkeys(seeds, (0, None)), 0
        while frontier := {
            paper for paper, (level, _) in visited.items() if level == depth
        }:
            depth += 1
            for source, target in directed_edges:
                if source in frontier:
                    visited.setdefault(target, (depth, source))
        expected += [
            (direction, paper, *depth_and_parent)
            for paper, depth_and_parent in visited.items()
        ]
    assert max(row[2] for row in expected) > 1
    assert_rows(queries.snowball_references(spark, data_dir), expected)


def test_pagerank_matches_power_iteration(spark, data_dir):
    edges = citation_links(data_dir)
    papers = {row["paper_id"] for row in read_rows(data_dir, "reference_lists")} | {
        cited for _, cited in edges
    }
    out_degree = Counter(paper for paper, _ in edges)
    in_degree = Counter(cited for _, cited in edges)
    scores = dict.fromkeys(papers, 1 / len(papers))
    for _ in range(20):
        dangling_mass = sum(
            score for paper, score in scores.items() if not out_degree[paper]
        )
        previous_scores, scores = scores, dict.fromkeys(
            papers, (0.15 + 0.85 * dangling_mass) / len(papers)
        )
        for paper, cited in edges:
            scores[cited] += 0.85 * previous_scores[paper] / out_degree[paper]
    actual = {
        paper: tuple(rest)
        for paper, *rest in to_sorted_tuples(queries.citation_pagerank(spark, data_dir))
    }
    assert actual == {
        paper: (
            pytest.approx(scores[paper], rel=1e-11, abs=0),
            in_degree[paper],
            out_degree[paper],
        )
        for paper in papers
    }


def test_snowball_search_traverses_entire_citation_chain(spark):
    references_df = make_df(
        spark,
        REFERENCE_LISTS,
        [(str(paper), [cites(str(paper + 1))], None) for paper in range(18)],
    )
    visited_df = snowball_search(
        make_df(spark, "paper_id STRING", [("0",)]), references_df
    ).select("direction", "paper_id", "depth")
    assert_rows(
        visited_df,
        [
            ("forward", "0", 0),
            *(("backward", str(depth), depth) for depth in range(19)),
        ],
    )


def test_connected_components_handles_long_chains_and_hub(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(200, 400)),
        *((599, node) for node in range(400, 599)),
    ]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(150)]
    actual_df = connected_components(
        make_df(spark, "node INT, root INT", [(max(edge), min(edge)) for edge in edges])
    )
    roots = {
        node: min(component)
        for node, component in components(range(900), edges).items()
    }
    assert_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_cocitation_is_correct_with_tiling_masks_and_duplicate_lists(spark, tmp_path):
    rng = random.Random(2)
    cited_lists = [
        ["hub", *map(str, rng.sample(range(60), rng.randint(0, 14)))]
        for _ in range(120)
    ]
    rows = [
        (str(paper), list(map(cites, ids)), None)
        for paper, ids in enumerate(cited_lists + cited_lists[:9])
    ]
    expected = run_statement(
        write_tables(tmp_path, reference_lists=rows), "co_cited_papers"
    )
    assert sum(len(ids) > 4 for ids in cited_lists) > 63
    assert_rows(
        closest_partners(make_df(spark, REFERENCE_LISTS, rows), tile_papers=4), expected
    )


def test_list_citing_all_papers_is_counted_without_pairwise_expansion(spark):
    num_papers = 100_000
    rows = [
        (f"by {paper}", [cites(str(paper)), cites(str(paper + 1))], None)
        for paper in range(0, num_papers, 2)
    ]
    rows.append(("survey", [cites(str(paper)) for paper in range(num_papers)], None))
    partners_df = closest_partners(make_df(spark, REFERENCE_LISTS, rows))
    summary_df = partners_df.selectExpr(
        "int(paper_id) ^ int(partner_id) AS apart",
        "partner_rank",
        "co_citations",
        "strength",
    )
    assert to_sorted_tuples(summary_df.groupBy(summary_df.columns).count()) == [
        (1, 1, 2, 1.0, num_papers)
    ]
