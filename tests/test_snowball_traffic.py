"""Tests that snowball search shuffle volume does not grow with traversal depth. Uses a synthetic graph."""

from hashlib import sha1

import pytest

from citeloom.operators.graph import snowball_search
from citeloom.sources.schemas import REFERENCE_LISTS
from tests.support import make_df, measured


@pytest.mark.usefixtures("at_scale")
def test_additional_hops_do_not_reshuffle_edges(spark):
    ids = [sha1(b"%d" % i).hexdigest() for i in range(20_000)]
    edges = [
        *((str(i), str(i + 1)) for i in range(5)),
        ("a", "b"),
        *zip(ids[::2], ids[1::2]),
    ]
    rows = [
        {"paper_id": citing, "data_items": [{"cited_paper": {"paper_id": cited}}]}
        for citing, cited in edges
    ]
    shuffle_sizes = []
    for seed, expected_count in [("a", 3), ("0", 7)]:
        with measured(spark) as job_metrics:
            result_df = snowball_search(
                make_df(spark, "paper_id STRING", [(seed,)]),
                make_df(spark, REFERENCE_LISTS, rows),
            )
        assert result_df.count() == expected_count
        shuffle_sizes.append(job_metrics["shuffled"])
    assert shuffle_sizes[1] < 1.2 * shuffle_sizes[0]
