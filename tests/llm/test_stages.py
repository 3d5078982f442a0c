"""Test each pipeline stage in isolation on edge-case rows that upstream stages would normally filter out."""

import pytest

from corpus_pipeline import STAGES
from tests.llm.support import generate_text
from tests.support import assert_rows, get_data_folder, make_df

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, kept INT, matches INT, document INT"
REPEATED, LONG, NAMELESS, NULL, EMPTY = (
    (key, text, None, None, None, 1, 2, 3)
    for key, text in [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 50_000)),
        (None, generate_text(3, 30)),
        (4, None),
        (5, ""),
    ]
)
ROWS = [REPEATED, REPEATED, LONG, NAMELESS, NULL, EMPTY]
EXPECTED_ROWS_BY_STAGE = {"quality_rules": ROWS[:4], "near_duplicates": ROWS[1:]}


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows(spark, side_by_side, name):
    def check_stage(name: str) -> None:
        docs = make_df(spark, SCHEMA, ROWS)
        result = dict(STAGES)[name](spark, docs, get_data_folder("sf0.001"))
        assert_rows(result.drop("copy"), EXPECTED_ROWS_BY_STAGE.get(name, ROWS))

    side_by_side(check_stage, name=name)
