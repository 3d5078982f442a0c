"""Tests that weight sensitivity shuffles one row per paper rather than one per weight. Uses synthetic papers."""

import random

import pytest

from citeloom.operators.scoring import compute_weight_sensitivity
from citeloom.params import METRICS, SelectionParams
from tests.support import assert_rows, make_df, measured, settings

SCALED_METRICS_SCHEMA = ", ".join(
    ["run_id BIGINT", "paper_id STRING", *(f"{name} DOUBLE" for name in METRICS)]
)


@pytest.mark.usefixtures("at_scale")
def test_paper_ids_are_not_shuffled_per_weight(spark):
    rng = random.Random(0)
    num_papers = 3000
    id_length = 400
    rows = [
        (i // 30, rng.randbytes(id_length // 2).hex(), *(rng.random() for _ in METRICS))
        for i in range(num_papers)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}), measured(
        spark
    ) as job_metrics:
        result = compute_weight_sensitivity(
            make_df(spark, SCALED_METRICS_SCHEMA, rows)
        ).collect()
    assert [row.shortlisted for row in result] == [20] * 500
    assert job_metrics["shuffled"] < 5 * num_papers * id_length


@pytest.mark.parametrize(
    ("more", "usual", "without_pages"),
    [
        ([], (2, 2, 0, "a"), (2, 1, 2, "b")),
        ([(1, "a", 1.0, None, None, None, None)], (1, 1, 1, "a"), (1, 0, 3, "b")),
        ([(1, "b", 0.0, None, None, None, None)], (3, 2, 2, "a"), (3, 1, 2, "b")),
    ],
)
def test_handles_nulls_and_duplicate_papers(spark, more, usual, without_pages):
    rows = [(1, "a", 1.0, None, None, None, None), (1, "b", 0.5, 0.1, None, 0.1, None)]
    rows += [
        (1, "c", None, 0.05, None, 0.05, None),
        (None, "d", 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    result_df = compute_weight_sensitivity(
        make_df(spark, SCALED_METRICS_SCHEMA, rows + more),
        SelectionParams(shortlist_size=2),
    )
    assert_rows(
        result_df,
        [
            (1, name, *(without_pages if name == "pages_minus_refs" else usual))
            for name in METRICS
        ],
    )
