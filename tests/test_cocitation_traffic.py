"""Tests that co-citation does not shuffle a row or an ID per pair. The reference lists are synthetic."""

import random

import pytest

from citeloom.operators.cocitation import closest_partners
from citeloom.sources.schemas import REFERENCE_LISTS
from tests.odd_rows import cites
from tests.support import assert_rows, make_df, measured, run_statement, write_tables


@pytest.mark.usefixtures("at_scale")
def test_shuffles_under_ten_bytes_per_pair(spark, tmp_path):
    rng = random.Random(0)
    num_lists = 200
    list_size = 100
    paper_ids = [rng.randbytes(20).hex() for _ in range(2000)]
    rows = [
        (
            rng.randbytes(20).hex(),
            list(map(cites, rng.sample(paper_ids, list_size))),
            None,
        )
        for _ in range(num_lists)
    ]
    with measured(spark) as metrics:
        co_cited_df = closest_partners(make_df(spark, REFERENCE_LISTS, rows))
    assert_rows(
        co_cited_df,
        run_statement(write_tables(tmp_path, reference_lists=rows), "co_cited_papers"),
    )
    assert metrics["shuffled"] < 10 * num_lists * list_size * (list_size - 1) / 2


def test_counts_match_sql_for_highly_cited_papers(spark, tmp_path):
    rng = random.Random(1)
    citations = [
        ["hub", "Hub", "é", *map(str, rng.sample(range(40), rng.randint(0, 9)))]
        for _ in range(100)
    ]
    rows = [
        (str(paper_id), list(map(cites, refs)), None)
        for paper_id, refs in enumerate(citations)
    ]
    expected = run_statement(
        write_tables(tmp_path, reference_lists=rows), "co_cited_papers"
    )
    assert_rows(
        closest_partners(
            make_df(spark, REFERENCE_LISTS, rows), tile_papers=4, hub_citations=11
        ),
        expected,
    )


def test_merges_reference_lists_by_paper_id_and_ignores_missing_ids(spark):
    citations = [
        ("p", ["a"]),
        ("p", ["b"]),
        ("q", ["a", "b", "", None]),
        (None, ["a", "b"]),
        ("r", []),
    ]
    citations += [("s", ["c", "d"])] * 2
    references_df = make_df(
        spark,
        REFERENCE_LISTS,
        [(paper_id, list(map(cites, refs)), None) for paper_id, refs in citations],
    )
    expected = [
        ("a", "b", 1, 2, 1.0),
        ("b", "a", 1, 2, 1.0),
        ("c", "d", 1, 4, 2.0),
        ("d", "c", 1, 4, 2.0),
    ]
    assert_rows(closest_partners(references_df), expected)
    assert_rows(closest_partners(references_df.limit(0)), [])
