"""Tests that search candidates are limited to documents containing the rarest terms of the most selective group."""

from citeloom.operators.search import candidate_pairs, match_queries
from citeloom.sources.schemas import SAVED_SEARCHES
from tests.support import assert_rows, make_df

QUERIES = [
    "(review | survey) + halophyte",
    "halophyte + (review | survey)",
    "the + (review | survey) + (ha* | unseen)",
    '"of the halophyte"',
    '"halophyte re*" + of',
]


def test_group_and_term_order_does_not_affect_candidates_or_matches(spark):
    titles = [
        "A survey of the halophyte, reviewed",
        *["A review of the soil"] * 49,
    ] * 60
    documents_df = make_df(spark, "paper_id INT, title STRING", enumerate(titles))
    searches_df = make_df(
        spark,
        SAVED_SEARCHES,
        [{"search_id": i, "query_text": query} for i, query in enumerate(QUERIES)],
    )
    expected = [
        (search_id, paper_id)
        for search_id in range(len(QUERIES))
        for paper_id in range(0, 3000, 50)
    ]
    for operator in (candidate_pairs, match_queries):
        assert_rows(
            operator(documents_df, "paper_id", ["title"], searches_df).select(
                "search_id", "paper_id"
            ),
            expected,
        )
