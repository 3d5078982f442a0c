"""Tests for every corpus query with column name collisions, all-null tables and empty tables."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from citeloom.llm import queries
from tests.support import assert_rows, get_data_folder

ROW_COUNT = 40
QUERIES = [
    queries.secret_report,
    queries.page_texts,
    queries.quality_report,
    queries.chat_texts,
    queries.source_mix,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.contamination_report,
    queries.token_counts,
    queries.simhash_groups,
    queries.vector_codes,
    queries.whitened_embeddings,
    corpus_pipeline.run,
]
NULL_INPUT_ROW_COUNTS = {
    queries.chat_texts: 1,
    queries.vector_codes: 0,
    queries.whitened_embeddings: 0,
    corpus_pipeline.run: 0,
}
SOURCE_CODE = "".join(
    path.read_text() for path in Path(queries.__file__).parent.rglob("*.py")
)
INTERNAL_COLUMN_NAMES = sorted(
    {
        *re.findall(r'"([a-z_][a-z0-9_]*)"', SOURCE_CODE),
        "_key_hash",
        "_block",
        "col",
        "pos",
    }
)


def with_clashing_columns(table: pa.Table) -> pa.Table:
    extra_columns = {
        name.upper(): ["clash"] * len(table)
        for name in INTERNAL_COLUMN_NAMES
        if name not in table.column_names
    }
    return pa.table(dict(zip(table.column_names, table.columns)) | extra_columns)


def all_null(table: pa.Table) -> pa.Table:
    return pa.table(
        [pa.nulls(3, field.type) for field in table.schema], table.column_names
    )


INPUT_TRANSFORMS = {
    "plain": lambda table: table,
    "clashing": with_clashing_columns,
    "null": all_null,
    "empty": lambda table: table[:0],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    case_dirs = {case: tmp_path_factory.mktemp(case) for case in INPUT_TRANSFORMS}
    for name in (
        "documents",
        "pages",
        "benchmark",
        "labels",
        "conversations",
        "embeddings",
    ):
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")[
            :ROW_COUNT
        ]
        for case, transform in INPUT_TRANSFORMS.items():
            pq.write_table(transform(table), case_dirs[case] / f"{name}.parquet")
    return {case: str(case_dir) for case, case_dir in case_dirs.items()}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_tables(spark, folders, side_by_side, query):
    def check(query) -> None:
        baseline = query(spark, folders["plain"]).toArrow()
        assert_rows(
            query(spark, folders["clashing"]).select(*baseline.column_names), baseline
        )
        assert query(
            spark, folders["null"]
        ).toArrow().num_rows == NULL_INPUT_ROW_COUNTS.get(query, 3)
        assert query(spark, folders["empty"]).toArrow().num_rows == 0

    side_by_side(check, query=query)
